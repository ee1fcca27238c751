"""Compare recent and historical trading for every group and as-of day in a single sweep-line pass.

As the as-of day advances, each day of trading *enters* the trigger window, *ages* into the lookback window
and finally *leaves* it. The windows change only at these events. Each day of activity is therefore expanded
into three events, running sums over a group's events give the aggregates of both windows, and the output is
a set of *spans*: ranges of as-of days over which the aggregates are constant.

This produces at most three rows per trading day, regardless of the number of as-of days. Activity is
pre-aggregated by day, so group size is bounded by the number of days even for heavily skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    date_sub,
    dayofmonth,
    desc,
    greatest,
    inline,
    lead,
    least,
    lit,
    month,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    year,
)

from tidemark.functions.dates import (
    day_literal,
    explode_date_range,
    lookback_expiry_date,
    earliest_date_months_after,
    lookback_end,
    in_period,
)
from tidemark.functions.money import ExactSum, to_dollars, increase
from tidemark.operators.activity import sum_activity
from tidemark.operators.sizing import repartition_by_source_size
from tidemark.settings import AVG, PEAK, Period, Windows

# Event types. _LINGERS is emitted daily to carry the peak of late-arriving activity booked directly into the
# lookback window. That activity is out of date order, so the running maxima used for other peaks miss it.
_ENTERS, _AGES, _LEAVES, _LINGERS = range(4)

# Events are ordered on a timeline with 32 days per month and 32 positions per day, so that any number of
# months is a fixed offset.
_DAY_WIDTH = 32
_MONTH_WIDTH = 32 * _DAY_WIDTH

MEASURE_COLUMNS = (
    "trigger_avg",
    "trigger_peak",
    "lookback_avg",
    "lookback_peak",
    "increase_avg",
    "increase_peak",
)

# Deduplication key for increases within a group and metric.
STATE_COLUMNS = ("trigger_value", "lookback_value")


def compare_windows(
    activity: DataFrame,
    keys: Sequence[str],
    as_of_period: Period,
    windows: Windows,
    no_history: float,
    arrival_date: Column | None = None,
    since: date | None = None,
) -> DataFrame:
    """Return the spans of ``as_of_period`` during which a group has a trade in its trigger window.

    Each span runs from ``first_day`` to ``last_day`` and has the trigger value, lookback value and
    increase for both metrics. The trigger peak covers only the as-of day itself, so ``trigger_peak`` and
    ``increase_peak`` are valid only on ``first_day``. Rows with a null key are excluded.

    With ``arrival_date``, activity is excluded from as-of days before that date; null means always available.
    With ``since``, earlier activity is ignored. This saves a sort if no remaining activity can leave the lookback.
    """
    if since:
        activity = activity.filter(col("trade_date") >= day_literal(since))
    daily_activity = prepare_daily_activity(
        activity, keys, as_of_period, windows, arrival_date
    )
    handle_late = arrival_date is not None
    handle_expiry = not since or since < windows.lookback(as_of_period.last).first
    events = _build_window_events(
        repartition_by_source_size(daily_activity, keys),
        as_of_period,
        windows,
        handle_late,
    )
    return _compute_measures(
        _compute_running_windows(
            events, keys, as_of_period, windows, handle_late, handle_expiry
        ),
        keys,
        no_history,
    )


def prepare_daily_activity(
    activity: DataFrame,
    keys: Sequence[str],
    as_of_period: Period,
    windows: Windows,
    arrival_date: Column | None = None,
) -> DataFrame:
    """Aggregate activity by group, trade date and, if it arrives late for any as-of day, ``late_until``."""
    filtered = activity.filter(
        in_period("trade_date", windows.reach(as_of_period))
    ).dropna(subset=list(keys))

    # Dates common to the lookback windows of all as-of days are interchangeable, so collapse them into one row.
    common_start = windows.lookback(as_of_period.last).first
    common_end = windows.lookback(as_of_period.first).last
    trade_date = col("trade_date")
    group_cols = [
        when(trade_date.between(common_start, common_end), common_end)
        .otherwise(trade_date)
        .alias("trade_date")
    ]
    if arrival_date is not None:
        filtered = filtered.filter(
            arrival_date.isNull() | (arrival_date <= as_of_period.last)
        )
        group_cols.append(
            when(
                arrival_date > greatest(trade_date, lit(as_of_period.first)),
                arrival_date,
            ).alias("late_until")
        )
    return sum_activity(filtered, [*keys, *group_cols])


def _first_timeline_position(lookback_last_day: Column) -> Column:
    """Return the first timeline position for the as-of days whose lookback ends on the given day."""
    months = year(lookback_last_day).cast("bigint") * 12 + month(lookback_last_day)
    return months * _MONTH_WIDTH + dayofmonth(lookback_last_day) * _DAY_WIDTH


def _build_window_events(
    daily_activity: DataFrame, as_of_period: Period, windows: Windows, handle_late: bool
) -> DataFrame:
    """Explode each activity row into events, each with an as-of ``day`` and a timeline position (``place``)."""

    def make_event(kind: int, day: Column, position: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), day.alias("day"), position.alias("place")
        )

    def make_event_on_day(kind: int, day: Column) -> Column:
        return make_event(
            kind,
            day,
            _first_timeline_position(lookback_end(day, windows)) + dayofmonth(day),
        )

    trade_date = col("trade_date")
    with_event_dates = daily_activity.withColumns(
        {
            "ages_on": earliest_date_months_after(trade_date, windows.trigger_months),
            "ages_at": _first_timeline_position(trade_date),
            "leaves_on": lookback_expiry_date(trade_date, windows),
        }
    )
    enter_event = make_event_on_day(_ENTERS, trade_date)
    age_event = make_event(_AGES, col("ages_on"), col("ages_at"))
    leave_event = make_event(
        _LEAVES,
        col("leaves_on"),
        col("ages_at") + windows.lookback_months * _MONTH_WIDTH,
    )
    events = array(enter_event, age_event, leave_event)

    if handle_late:
        arrival_date = col("late_until")
        with_event_dates = with_event_dates.filter(
            arrival_date.isNull() | (arrival_date < col("leaves_on"))
        )
        remaining_days = sequence(
            arrival_date, least(date_sub("leaves_on", 1), lit(as_of_period.last))
        )
        late_lookback_events = concat(
            array(
                make_event_on_day(_ENTERS, arrival_date),
                make_event_on_day(_AGES, arrival_date),
                leave_event,
            ),
            transform(remaining_days, lambda day: make_event_on_day(_LINGERS, day)),
        )
        events = (
            when(arrival_date >= col("ages_on"), late_lookback_events)
            .when(
                arrival_date.isNotNull(),
                array(make_event_on_day(_ENTERS, arrival_date), age_event, leave_event),
            )
            .otherwise(events)
        )
    return with_event_dates.select("*", inline(events)).filter(
        col("day") <= as_of_period.last
    )


def _compute_running_windows(
    events: DataFrame,
    keys: Sequence[str],
    as_of_period: Period,
    windows: Windows,
    handle_late: bool,
    handle_expiry: bool,
) -> DataFrame:
    """Compute both windows' aggregates after each day's last event, and the as-of days for which they are valid.

    A running maximum does not support removing values, so the timeline is split into lookback-sized blocks, counting
    back from the last as-of day (van Herk 1992). A lookback then contains the activity that aged in since the block
    started and the activity that will leave before it ends: one forward and one backward running maximum.
    """
    last_position = _first_timeline_position(
        day_literal(windows.lookback(as_of_period.last).last)
    ) + (_DAY_WIDTH - 1)
    block = ceil(
        (col("place") - last_position) / (windows.lookback_months * _MONTH_WIDTH)
    )
    block_cols = ["block"] if handle_expiry else []

    # Ids often share long prefixes, so sorting by their hash first avoids most string comparisons.
    events = events.withColumns({"key_hash": xxhash64(*keys), "block": block})
    group_window = Window.partitionBy("key_hash", *keys).orderBy(*block_cols, "place")
    block_window = Window.partitionBy("key_hash", *keys, *block_cols)
    kind = col("kind")

    def running_sum(value: Column, add_kind: int, remove_kind: int) -> Column:
        delta = when(kind == add_kind, value).when(kind == remove_kind, -value)
        return F.sum(delta).over(group_window.rowsBetween(Window.unboundedPreceding, 0))

    def max_peak_if(condition: Column) -> Column:
        return F.max(when(condition, col("peak")))

    is_aging = kind == _AGES
    is_leaving = kind == _LEAVES
    enters_in_period = (kind == _ENTERS) & (col("day") >= as_of_period.first)
    trigger_max = when(enters_in_period, col("peak"))
    late_max = lit(None)
    if handle_late:
        same_day_window = block_window.orderBy("place").rangeBetween(0, 0)
        arrived_before_aging = ~(col("late_until") >= col("ages_on")).eqNullSafe(True)
        is_aging = is_aging & arrived_before_aging
        is_leaving = is_leaving & arrived_before_aging
        late_max = max_peak_if(kind == _LINGERS).over(same_day_window)
        trigger_max = max_peak_if(enters_in_period & col("late_until").isNull()).over(
            same_day_window
        )
    prefix_max = max_peak_if(is_aging).over(
        block_window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    )

    # Only a day's last event is followed by one on a later day; the others yield empty spans and are filtered out.
    total = ExactSum.held_in(events)
    states = events.withColumns(
        {
            "first_day": greatest("day", lit(as_of_period.first)),
            "last_day": coalesce(
                date_sub(lead("day").over(group_window), 1), lit(as_of_period.last)
            ),
            "trigger_trades": running_sum(col("trade_count"), _ENTERS, _AGES),
            "trigger_count": running_sum(col("valued_count"), _ENTERS, _AGES),
            "lookback_count": running_sum(col("valued_count"), _AGES, _LEAVES),
            **total.map(lambda limb: running_sum(limb, _ENTERS, _AGES)).columns(
                "trigger"
            ),
            **total.map(lambda limb: running_sum(limb, _AGES, _LEAVES)).columns(
                "lookback"
            ),
            "trigger_max": trigger_max,
            "lookback_max": greatest(prefix_max, late_max),
        }
    )
    if handle_expiry:
        suffix_max = max_peak_if(is_leaving).over(
            block_window.orderBy(desc("place")).rangeBetween(
                Window.unboundedPreceding, -1
            )
        )
        states = states.withColumn("lookback_max", greatest("lookback_max", suffix_max))
    return states.filter(
        (col("first_day") <= col("last_day")) & (col("trigger_trades") > 0)
    )


def _compute_measures(
    states: DataFrame, keys: Sequence[str], no_history: float
) -> DataFrame:
    """Compute means, peaks and increases. Ratios use integer-valued operands so equal ratios give equal doubles."""
    trigger_sum = ExactSum.held_in(states, "trigger")
    lookback_sum = ExactSum.held_in(states, "lookback")
    with_means = states.withColumns(
        {
            "trigger_mean": trigger_sum.mean(col("trigger_count")),
            "lookback_mean": lookback_sum.mean(col("lookback_count")),
        }
    )
    ratio_of_means = try_divide(
        trigger_sum.scaled() * col("lookback_count"),
        lookback_sum.scaled() * col("trigger_count"),
    )
    return with_means.select(
        *keys,
        "first_day",
        "last_day",
        to_dollars(col("trigger_mean")).alias("trigger_avg"),
        to_dollars(col("trigger_max")).alias("trigger_peak"),
        to_dollars(col("lookback_mean")).alias("lookback_avg"),
        to_dollars(col("lookback_max")).alias("lookback_peak"),
        increase(
            col("trigger_mean"), col("lookback_mean"), no_history, ratio_of_means
        ).alias("increase_avg"),
        increase(col("trigger_max"), col("lookback_max"), no_history).alias(
            "increase_peak"
        ),
    )


def explode_comparison_by_day(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``as_of`` day."""
    is_first_day = col("as_of") == col("first_day")
    peak_cols = {
        "trigger_peak": when(is_first_day, col("trigger_peak")),
        "increase_peak": when(is_first_day, col("increase_peak")).otherwise(0.0),
    }
    return (
        spans.withColumn("as_of", explode_date_range("first_day", "last_day"))
        .withColumns(peak_cols)
        .drop("first_day", "last_day")
    )


def find_increase_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per span and ``metric`` with a positive increase, from ``first_as_of`` to ``last_as_of``."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col("first_day").alias("first_as_of"),
            col(end_col).alias("last_as_of"),
            col(f"trigger_{metric}").alias("trigger_value"),
            col(f"lookback_{metric}").alias("lookback_value"),
            col(f"increase_{metric}").alias("increase"),
        )
        for metric, end_col in ((AVG, "last_day"), (PEAK, "first_day"))
    ]
    return spans.select(*keys, inline(array(*metric_structs))).filter(
        col("increase") > 0
    )


def find_distinct_increases(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the output of ``find_increase_spans`` by state, keeping each state's first and last as-of day.

    The comparison output is already partitioned by ``keys``, so this needs no shuffle.
    """
    return (
        find_increase_spans(spans, keys)
        .groupBy("metric", *keys, *STATE_COLUMNS)
        .agg(
            F.min("first_as_of").alias("first_as_of"),
            F.max("last_as_of").alias("last_as_of"),
            F.max("increase").alias("increase"),
        )
    )
