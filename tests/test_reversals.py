"""Test reversal matching against a sequential reference implementation."""

import math
import random
from datetime import timedelta

from tests.builders import day, trade, write_register
from tests.comparing import assert_same_rows
from tidemark.cli import main
from tidemark.jobs.reversals import reversal_matching
from tidemark.operators.reversals import BOOKING_KEYS


def get_booking_key(row: dict) -> tuple:
    return tuple(row[name] for name in BOOKING_KEYS)


def reference_matches(ledger) -> dict[tuple, tuple | None]:
    def get_sorted_distinct_keys(rows):
        return sorted(
            {get_booking_key(row) for row in rows},
            key=lambda key: (key[3] or day("1900-01-01"), key[0]),
        )

    originals = get_sorted_distinct_keys(
        row
        for row in ledger
        if not row["ref_type"] and (row["settlement_amount"] or 0) > 0
    )
    matches = {}
    for reversal in get_sorted_distinct_keys(row for row in ledger if row["ref_type"]):
        _, *holding, trade_date, txn_type, amount, currency = reversal
        candidates = (
            []
            if None in reversal
            else [
                key
                for key in originals
                if [*key[1:3], *key[4:]] == [*holding, txn_type, -amount, currency]
                and key[3]
                and key[3] <= trade_date
            ]
        )
        matches[reversal] = (
            originals.pop(originals.index(candidates[-1])) if candidates else None
        )
    return matches


def test_reversals_match_in_lifo_order_across_partitions(
    spark, tmp_path, output, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)

    def make_random_trade() -> dict:
        sign = rng.choice([1, -1])
        return trade(
            rng.choice(
                [None, *[day("2016-01-01") + timedelta(days=rng.randrange(40))] * 30]
            ),
            rng.choice([None, -sign * 100.0, sign * 5.5, *[sign * 100.0] * 12]),
            txn_id=f"{rng.choice('Xé😀')}{rng.randrange(900)}",
            holder_id=rng.choice([None, "I", *"H" * 12]),
            txn_type=rng.choice(["02", "02", "02", "03"]),
            txn_currency=rng.choice([None, "usd", *["USD"] * 20]),
            ref_type="RE" if sign < 0 else None,
        )

    ledger = [make_random_trade() for _ in range(900)]
    ledger += rng.choices(ledger, k=200)
    main(
        [
            "reversals",
            "--input",
            write_register(tmp_path / "in", ledger=ledger),
            "--output",
            output.path,
        ]
    )
    results = {
        name: spark.read.parquet(f"{output}/reversals/{name}")
        for name in ("matches", "standing", "quarantine")
    }

    matches = reference_matches(ledger)
    expected_rows = [
        (*reversal, *(original[0:4:3] if original else (None, None)))
        for reversal, original in matches.items()
    ]
    assert_same_rows(results["matches"], expected_rows)
    assert_same_rows(
        results["quarantine"],
        [reversal for reversal, original in matches.items() if not original],
    )
    eligible_keys = [
        get_booking_key(row)
        for row in ledger
        if not row["ref_type"] and row["trade_date"]
    ]
    assert_same_rows(
        results["standing"].select(*BOOKING_KEYS),
        [key for key in eligible_keys if key not in matches.values()],
    )
    assert 100 < sum(map(bool, matches.values())) < len(matches) - 50


def test_later_pending_and_invalid_rows_are_not_matched(spark, tmp_path):
    ledger = [
        trade("2017-01-09", txn_id="pending", allotted_flag="N"),
        trade("2017-01-11", txn_id="later"),
        trade("2017-01-10", -100.0, txn_id="early", ref_type="RE"),
        trade("2017-01-12", -100.0, txn_id="lower case", ref_type="re"),
        *[
            trade("2017-01-12", amount, txn_id="unusable", ref_type="RE")
            for amount in (math.nan, -math.inf)
        ],
    ]
    matches_df = reversal_matching(spark, write_register(tmp_path, ledger=ledger))
    actual_df = matches_df.select("txn_id", "settlement_amount", "original_txn_id")
    assert_same_rows(actual_df, [("early", -100.0, None), ("unusable", None, None)])
