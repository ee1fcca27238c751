"""Test exposure tracing against exhaustive path search, and trend detection against hand-computed values."""

import math
import random
from datetime import timedelta

from tests.builders import day, create_dataframe, trade, write_register
from tests.comparing import assert_same_rows
from tidemark.operators.exposure import trace_exposure
from tidemark.plans.blind_spots import creeping_increases, watch_list_exposure


def reference_exposure(transfers, sources) -> list[tuple]:
    best_by_holder = {}

    def traverse(path: list[str], min_date) -> None:
        for *endpoints, trade_date in transfers:
            if (
                path[-1] in endpoints
                and trade_date >= min_date
                and (neighbor := endpoints[endpoints[0] == path[-1]]) not in path
            ):
                exposure = trade_date, len(path), path[0]
                best_by_holder[neighbor] = min(
                    best_by_holder.get(neighbor, exposure), exposure
                )
                traverse([*path, neighbor], trade_date)

    for source in sources:
        traverse([source], day("0001-01-01"))
    return [
        (holder, *exposure)
        for holder, exposure in best_by_holder.items()
        if holder not in sources
    ]


def test_exposure_matches_exhaustive_path_search(spark):
    rng, transfers = random.Random(0), []
    for group in range(25):
        holders = [f"{group}-{i}" for i in range(9)]
        transfers += [
            (*rng.sample(holders, 2), day("2017-01-01") + timedelta(rng.randrange(5)))
            for _ in range(14)
        ]
    sources = [f"{group}-{i}" for group in range(24) for i in (3, 6)] + [
        "without transfers"
    ]
    edges_df = create_dataframe(
        spark, "holder_a string, holder_b string, trade_date date", transfers
    )
    exposure_df = trace_exposure(
        edges_df,
        create_dataframe(
            spark, "holder_id string", [(source,) for source in sources * 2]
        ),
    )
    assert_same_rows(exposure_df, reference_exposure(transfers, sources))


def test_later_shorter_path_propagates_and_redemptions_count_from_exposure_date(
    spark, tmp_path
):
    transfers = [
        ("W", "A", 1),
        ("A", "B", 2),
        ("W", "B", 5),
        ("B", "C", 6),
        ("C", "too early", 4),
    ]
    ledger = [
        trade(
            f"2017-01-0{day_of_month}",
            txn_type="05",
            holder_id=holder,
            units_confirmed=1.0,
        )
        for *holders, day_of_month in transfers
        for holder in holders
    ]
    redemptions = [("2017-01-05", 7.0), ("2017-01-06", 10.0), ("2017-01-07", None)]
    ledger += [
        trade(trade_date, amount, txn_type="03", holder_id="C")
        for trade_date, amount in redemptions
    ]
    holder_info = [
        ("W", "Watch List"),
        ("W", "White List"),
        ("C", "White List"),
        ("C", None),
        ("A", "Watch List"),
    ]
    data_dir = write_register(
        tmp_path,
        ledger=ledger,
        holders=[("W", None), ("C", None)],
        holder_info=holder_info,
    )
    assert_same_rows(
        watch_list_exposure(spark, data_dir),
        [
            ("A", day("2017-01-01"), 1, "W", 0, 0.0),
            ("B", day("2017-01-02"), 2, "W", 0, 0.0),
            ("C", day("2017-01-06"), 2, "W", 4, 20.0),
        ],
    )


def test_empty_register_has_no_exposure_or_trends(spark, tmp_path):
    data_dir = write_register(tmp_path)
    assert (
        watch_list_exposure(spark, data_dir).isEmpty()
        and creeping_increases(spark, data_dir).isEmpty()
    )


def test_flags_upward_trend_despite_gaps_and_outlier_but_not_constant_amounts(
    spark, tmp_path
):
    months = [1, 2, 3, 5, 6, 8, 9, 12]
    amounts_by_holder = {
        "rising": {month: [1.0 if month == 3 else 2.0**month] for month in months},
        "saver": {month: [0.1] * month + [-5.0, 0.00001, None] for month in months[:6]},
        "short": {month: [float(month - 1)] for month in months[:6]},
        "unregistered": {month: [float(month)] for month in months},
    }
    ledger = [
        trade(f"2017-{month:02}-15", amount, holder_id=holder)
        for holder, amounts_by_month in amounts_by_holder.items()
        for month, amounts in amounts_by_month.items()
        for amount in amounts
    ]
    data_dir = write_register(
        tmp_path,
        ledger=ledger,
        holders=[(holder, None) for holder in list(amounts_by_holder)[:3]],
    )
    assert_same_rows(
        creeping_increases(spark, data_dir),
        [
            ("rising", "F", 8, 26, 2, 24 / math.sqrt(8 * 7 * 21 / 18), 2.0, True),
            ("saver", "F", 6, 0, 0, 0.0, 1.0, False),
        ],
    )
