"""Builders for small fund register test datasets. All holders, funds, trades and remarks are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.settings import shift_months
from tidemark.sources.schemas import TABLES, Columns, to_ddl

Row = Mapping | Sequence

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_txn_numbers = count()

day = date.fromisoformat


def arrow_table(columns: Columns, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Row]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a source table name or a DDL string such as "name string, size double"."""
    columns = TABLES.get(schema) or dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(arrow_table(columns, rows), to_ddl(columns))


def trade(
    on: str | date | None = "2017-01-10", amount: float | None = 100.0, **others
) -> dict:
    """Build a ledger row for an eligible USD purchase by holder H in fund F, with field overrides from ``others``."""
    return {
        "txn_id": f"T{next(_txn_numbers)}",
        "holder_id": "H",
        "fund_id": "F",
        "trade_date": day(on) if isinstance(on, str) else on,
        "txn_type": "02",
        "settlement_amount": amount,
        "txn_currency": "USD",
        "allotted_flag": "Y",
        **others,
    }


def write_register(
    folder: Path, base: Path | None = None, **tables: Iterable[Row]
) -> str:
    """Write all source tables as Parquet, appending the given rows to those from ``base`` if provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        table = arrow_table(columns, tables.get(name, []))
        if base:
            table = pa.concat_tables(
                [pq.read_table(base / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_register(
    folder: Path, base: Path | None = None, seed: int = 0
) -> str:
    """Write a random register with many month-end dates, ties, duplicates, nulls, unusual ids and invalid numbers."""
    rng = random.Random(seed)
    holders = [f"H{i}" for i in range(30)] + [
        "",
        " H1",
        "h1",
        'H,"\n',
        "Ωmega",
        "😀",
        "none",
    ]
    funds = ["F1", "F2", "F3", "F4", "f1", "", "all"]
    currencies = ["AAA", "BBB", "CCC", "DDD", "EEE"]
    ratings = [
        "White List",
        "Standard List",
        "Watch List",
        "Watch List",
        "Watch List ",
        "",
        None,
    ]
    remarks = [
        "ok",
        "",
        "NULL",
        "Straßpark",
        "ſp",
        "dıvıdend",
        "dispute",
        "class SP",
        "a\r\nb",
        "x" * 5000 + "migrat",
    ]

    def fuzz(value, edge_cases: Sequence, probability: float = 0.03):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def random_date() -> date:
        if rng.random() < 0.3:
            return date(2016, 11, 28) + timedelta(days=rng.randrange(70))
        month_start = shift_months(date(2015, 10, 1), rng.randrange(29))
        return month_start + timedelta(days=rng.choice([-3, -2, -1, -1, 0, 1, 14]))

    def random_number(*values: float) -> float | None:
        return fuzz(
            rng.choice(values),
            [0.0, -0.0, -values[0], -values[-1], None, math.nan, math.inf, -math.inf],
            0.12,
        )

    def random_timestamp(base_date: date | None) -> datetime | None:
        delay = timedelta(
            days=rng.choice([-1, 0, 0, 0, 0, 1, 3, 20, 35, 70, 250, 380, 390])
        )
        return fuzz(
            datetime.combine(
                (base_date or random_date()) + delay,
                time(23, 59, 59, rng.choice([0, 999_999])),
            ),
            [None],
        )

    def random_trade() -> dict:
        trade_date = fuzz(random_date(), [None])
        return trade(
            trade_date,
            random_number(
                100.0, 100.0, 100.1, 200.0, 300.3, 1500.0, 0.00004, 72_345.678_95
            ),
            txn_id=f"X{rng.randrange(4000)}",
            holder_id=fuzz(
                rng.choice([holders[0], rng.choice(holders), rng.choice(holders)]),
                [None, "stranger"],
            ),
            fund_id=fuzz(rng.choice(funds), [None, "unlisted"]),
            txn_type=fuzz(
                rng.choice(["02", "02", "03", "03", "05"]), ["2", "07", None]
            ),
            txn_subtype=fuzz(None, ["1", "4", "9", "01", ""], 0.1),
            txn_currency=fuzz("USD", [*currencies, "usd", None], 0.3),
            units_confirmed=random_number(1.0, 2.5, 40.0),
            units_allotted=random_number(1.0, 3.0),
            remarks=fuzz(None, remarks, 0.15),
            allotted_flag=fuzz("Y", ["N", "y", "Y ", None]),
            ref_type=fuzz(None, ["RE", "41", "re", "RE ", ""], 0.08),
            booked_at=random_timestamp(trade_date),
        )

    def random_rule_key() -> tuple:
        rule_date = rng.choice(
            [
                date(2015, 1, 1),
                date(2016, 12, 31),
                date(2016, 12, 31),
                date(2017, 6, 1),
                None,
            ]
        )
        return (
            fuzz(rng.choice(funds), [None, "unlisted"]),
            rng.choice(["02", "03", "05", None]),
            rule_date,
        )

    ledger = [random_trade() for _ in range(2200)]
    ledger += [
        {**row, "holder_id": rng.choice(holders)}
        for row in ledger[:120]
        if row["txn_type"] == "05"
    ]
    ledger += rng.choices(ledger, k=80) + [
        {**row, "booked_at": random_timestamp(None)}
        for row in rng.choices(ledger, k=80)
    ]
    currency_pairs = [
        ("AAA", "USD"),
        ("BBB", "uSd"),
        ("CCC", "AAA"),
        ("CCC", "bbb"),
        ("DDD", "CCC"),
        ("DDD", "EEE"),
        ("EEE", "DDD"),
    ]
    corrected_txn_ids = [f"X{rng.randrange(4000)}" for _ in range(200)] + [None]
    return write_register(
        folder,
        base,
        ledger=ledger,
        holders=[
            (
                holder,
                rng.choice(
                    ["Individual", "Individual", "Trust", "individual", "", None]
                ),
            )
            for holder in holders
        ],
        holder_info=[
            (
                rng.choice([*holders, None, "stranger"]),
                rng.choice(ratings),
                rng.choice(ratings),
            )
            for _ in range(55)
        ],
        funds=[
            (
                rng.choice([*funds, None]),
                rng.choice(["USD", "USD", "AAA", None]),
                rng.choice([1, 1, 0, None]),
            )
            for _ in range(24)
        ],
        fund_prices=[
            (
                fuzz(rng.choice(funds), [None]),
                fuzz(random_date(), [None]),
                random_number(8.0, 10.5, 120.25),
            )
            for _ in range(150)
        ],
        fx_rates=[
            (
                *fuzz(
                    rng.choice(currency_pairs),
                    [(None, "USD"), ("AAA", None), ("AAA", "uſd")],
                ),
                fuzz(random_date(), [None]),
                random_number(0.5, 1.25, 2.0),
            )
            for _ in range(120)
        ],
        pricing_rules=[
            (*random_rule_key(), rng.choice(["D", "W", None])) for _ in range(40)
        ],
        minimum_rules=[
            (*random_rule_key(), random_number(100.0, 250.0), random_number(1.0, 3.0))
            for _ in range(40)
        ],
        corrections=[
            (
                10**9 + i,
                rng.choice(corrected_txn_ids),
                random_number(50.0, 9000.0),
                random_number(0.0, 7.0),
                random_number(0.0, 0.0, 7.0),
                random_timestamp(None),
            )
            for i in range(260)
        ],
        case_reviews=[
            (
                10**9 + i,
                row["holder_id"],
                row["fund_id"],
                row["trade_date"],
                rng.choice([0, 0, 1, 2, None]),
            )
            for i, row in enumerate(rng.choices(ledger, k=300))
        ],
    )
