"""End-to-end detection tests, from source tables to alerts, on a dataset small enough to verify by hand."""

import pytest

from tests.builders import day, create_dataframe, trade, write_register
from tests.comparing import assert_same_rows
from tidemark import Monitor
from tidemark.operators.alerts import merge_breach_episodes
from tidemark.operators.thresholds import pivot_thresholds

THRESHOLDS_SCHEMA = "metric string, qual_segment string, quant_segment string, percentile double, threshold double"
HISTORY = {"2016-06-01": 100.0, "2016-09-01": 300.0}
JANUARY = {"2017-01-10": 900.0, "2017-01-31": 600.0}
RATINGS = {
    "watched": "Watch List",
    "standard": None,
    "white": "White List",
    "unrated": "Unrated",
    "new": "White List",
}


@pytest.fixture(scope="module")
def monitor(spark, tmp_path_factory) -> Monitor:
    """Holders have identical trades, but "new" has no history, "elsewhere" no thresholds and "left out" no segment."""
    holders = [*RATINGS, "elsewhere", "left out"]
    ledger = [
        trade(trade_date, amount, holder_id=holder)
        for holder in holders
        for trade_date, amount in (
            JANUARY if holder == "new" else HISTORY | JANUARY
        ).items()
    ]
    data_dir = write_register(
        tmp_path_factory.mktemp("detection"),
        ledger=ledger,
        holders=[(holder, "Individual") for holder in holders],
        holder_info=[(holder, RATINGS.get(holder, "Watch List")) for holder in holders],
    )
    segments = [*[(holder, "S") for holder in RATINGS], ("elsewhere", "other")]
    cutoffs = {0.5: 2.0, 0.75: 3.75, 0.95: 9.0}
    thresholds = [
        (metric, "Individual", "S", *cutoff)
        for metric in ("avg", "peak")
        for cutoff in cutoffs.items()
    ]
    return Monitor.from_folder(spark, data_dir).using(
        create_dataframe(spark, "holder_id string, quant_segment string", segments),
        create_dataframe(spark, THRESHOLDS_SCHEMA, thresholds),
    )


def test_alerts_require_increase_strictly_above_rating_threshold(monitor):
    jan_10 = day("2017-01-10")
    jan_30 = day("2017-01-30")
    jan_31 = day("2017-01-31")
    assert_same_rows(
        monitor.alerts().select(
            "holder_id",
            "metric",
            "first_as_of",
            "last_as_of",
            "trigger_value",
            "lookback_value",
            "increase",
        ),
        [
            ("watched", "avg", jan_10, jan_30, 900.0, 200.0, 4.5),
            ("watched", "avg", jan_31, jan_31, 750.0, 200.0, 3.75),
            ("watched", "peak", jan_10, jan_10, 900.0, 300.0, 3.0),
            ("standard", "avg", jan_10, jan_30, 900.0, 200.0, 4.5),
            ("new", "avg", jan_10, jan_30, 900.0, None, 1e6),
            ("new", "avg", jan_31, jan_31, 750.0, None, 1e6),
            ("new", "peak", jan_10, jan_10, 900.0, None, 1e6),
            ("new", "peak", jan_31, jan_31, 600.0, None, 1e6),
        ],
    )


def test_one_day_gap_ends_episode(spark):
    def make_span(
        metric: str, first_day: int, last_day: int, trigger_value: float
    ) -> tuple:
        return (
            "H",
            "F",
            metric,
            day(f"2017-01-{first_day:02d}"),
            day(f"2017-01-{last_day:02d}"),
            trigger_value,
        )

    schema = "holder_id string, fund_id string, metric string, first_as_of date, last_as_of date, trigger_value double"
    spans = [
        *[make_span("avg", 1, 5, 2.0)] * 2,
        make_span("peak", 2, 2, 9.0),
        make_span("peak", 6, 6, 3.0),
        make_span("avg", 8, 9, 1.0),
    ]
    assert_same_rows(
        merge_breach_episodes(create_dataframe(spark, schema, spans)),
        [
            ("H", "F", day("2017-01-01"), day("2017-01-06"), 6, 5, 2, 9.0),
            ("H", "F", day("2017-01-08"), day("2017-01-09"), 2, 2, 0, 1.0),
        ],
    )


def test_pivot_thresholds_averages_duplicates_and_keeps_single_metric_segments(spark):
    long_df = create_dataframe(
        spark,
        THRESHOLDS_SCHEMA,
        [
            ("avg", "a", "b", 0.5, 2.0),
            ("avg", "a", "b", 0.5, 4.0),
            ("peak", "a", "c", 0.95, 7.0),
        ],
    )
    assert_same_rows(
        pivot_thresholds(long_df),
        [("a", "b", 3.0, *[None] * 5), ("a", "c", *[None] * 5, 7.0)],
    )
