"""Streaming job that updates daily fund prices as quotes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    get,
    isnull,
    lit,
    sort_array,
    when,
    year,
)

from tidemark.functions.dates import month_key
from tidemark.operators.joins import lookup
from tidemark.operators.quotes import explode_intervals_to_days, filter_valid_quotes
from tidemark.sources.folders import Folder
from tidemark.sources.scratch import materialized
from tidemark.sources.stored_table import Step, StoredTable
from tidemark.streaming.feeds import FeedJob, upsert

_FUND_DAY_KEYS = ("fund_id", "effective_date")

# A mistyped date can generate centuries of daily rows, so dates outside this range share one partition.
_EXPECTED_YEAR_RANGE = (1970, 2069)


class DailyNavStream(FeedJob):
    """Maintains one price per fund and day between the fund's first and last quotes, with no limit on late data.

    The state holds the mean quote per fund and day, plus each fund's calendar of quote dates. A quote is
    forward-filled until the next quote date and closes the previous quote's interval. The calendar identifies both
    intervals, so each batch reads only the monthly partitions they overlap.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        in_range_date = when(
            year("effective_date").between(*_EXPECTED_YEAR_RANGE), col("effective_date")
        )
        self.prices = StoredTable(folder / "prices", month_key(in_range_date))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate quotes per fund and day, plus a rollup row (null ``first_day``) with each fund's calendar."""
        quotes_df = filter_valid_quotes(stream_df, ["fund_id"], "nav")
        exploded_df = quotes_df.withColumn(
            "first_day", explode(array("quoted_on", lit(None)))
        )
        return exploded_df.groupBy("fund_id", "first_day").agg(
            count("*").alias("quote_count"),
            avg("nav").alias("nav"),
            sort_array(collect_set("quoted_on")).alias("calendar"),
        )

    def publish(self, changes_df: DataFrame, idempotency_key: Step) -> None:
        with materialized(_get_changed_intervals(changes_df), "spans") as changed_df:
            intervals_df = changed_df.drop("before")
            if self.prices.exists():
                intervals_df = intervals_df.unionByName(self._spans_before(changed_df))
            daily_df = explode_intervals_to_days(intervals_df).select(
                *_FUND_DAY_KEYS, "quoted_on", "quote_count", "nav"
            )
            upsert(self.prices, daily_df, _FUND_DAY_KEYS, idempotency_key)

    def read(self) -> DataFrame:
        return self.prices.read()

    def _spans_before(self, changed_df: DataFrame) -> DataFrame:
        """Return intervals for the unchanged stored quotes directly preceding a changed date, ending the day before it."""
        last_day = date_sub("first_day", 1).alias("last_day")
        previous_df = changed_df.select(
            "fund_id", col("before").alias("effective_date"), last_day
        ).dropna()
        previous_df = lookup(
            previous_df,
            changed_df.select("fund_id", "first_day").toDF(*_FUND_DAY_KEYS),
            _FUND_DAY_KEYS,
            "anti",
        )
        stored_df = lookup(
            self.prices.read(self.prices.partitions_of(previous_df)),
            previous_df,
            _FUND_DAY_KEYS,
            "inner",
        )
        return stored_df.withColumnRenamed("effective_date", "first_day")


def _get_changed_intervals(changes_df: DataFrame) -> DataFrame:
    """Return the validity interval of each changed quote date, with the previous quote date in ``before``."""
    calendars_df = changes_df.filter(isnull("first_day")).select("fund_id", "calendar")
    quotes_df = lookup(
        changes_df.dropna(subset="first_day").drop("calendar"),
        calendars_df,
        ["fund_id"],
        "inner",
    )
    position = array_position("calendar", col("first_day")).cast("int")
    interval_columns = {
        "quoted_on": col("first_day"),
        "last_day": coalesce(date_sub(get("calendar", position), 1), "first_day"),
        "before": get("calendar", position - 2),
    }
    return quotes_df.withColumns(interval_columns).drop("calendar")
