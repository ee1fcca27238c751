"""DuckDB SQL implementations of the what-if reports. Each alternative is evaluated independently."""

from tidemark.plans import monitor_sql as m

_ALERT_KEYS = f"metric, risk_rating, {m.HOLDING_KEYS}"
_PERCENTS = [*range(50, 100, 5), 99]

THRESHOLD_TUNING_SQL = f"""
{m.WITH_SEGMENTS},
raised AS (
    SELECT DISTINCT {_ALERT_KEYS}, pct, trigger_value, lookback_value
    FROM {m.increases(m.detection_comparison(), f"{m.SEGMENT_KEYS}, risk_rating, {m.HOLDING_KEYS}")}
    JOIN {m.thresholds(m.points(), _PERCENTS)} USING (metric, {m.SEGMENT_KEYS}) WHERE increase > threshold),
lines AS (
    FROM unnest(['avg', 'peak']) a(metric), unnest(['White List', 'Standard List', 'Watch List']) b(risk_rating),
         unnest({_PERCENTS}) c(pct))
SELECT metric, risk_rating, pct, count(holder_id) AS alert_count,
       count(holder_id) FILTER ({m.NO_HISTORY}) AS no_history_count, count(DISTINCT holder_id) AS holder_count
FROM lines LEFT JOIN raised USING (metric, risk_rating, pct) GROUP BY ALL"""


def _workload(trigger_months: int, lookback_months: int) -> str:
    months = (trigger_months, lookback_months)
    return f"""(
    WITH found AS MATERIALIZED {m.points(months=months)},
    raised AS MATERIALIZED {m.alerts(m.breaches(m.detection_comparison(months=months), limits=m.thresholds("found")))}
    SELECT {trigger_months} AS trigger_months, {lookback_months} AS lookback_months, metric,
           (SELECT count(*) FROM found f WHERE f.metric = line.metric) AS point_count, count(holder_id) AS alert_count,
           count(DISTINCT holder_id) AS holder_count, count(DISTINCT holder_id) FILTER (shared) AS shared_holders
    FROM unnest(['avg', 'peak']) line(metric) LEFT JOIN raised USING (metric)
    LEFT JOIN standard USING (metric, holder_id) GROUP BY metric)"""


WINDOW_TUNING_SQL = f"""
{m.WITH_THRESHOLDS}, standard AS MATERIALIZED (SELECT DISTINCT metric, holder_id, true AS shared FROM {m.alerts()})
{_workload(1, 12)} UNION ALL {_workload(1, 6)} UNION ALL {_workload(3, 6)}"""

THRESHOLD_BACKTEST_SQL = f"""
{m.WITH_THRESHOLDS}, later AS MATERIALIZED {m.points(m.YEAR_2017)}
SELECT metric, {m.SEGMENT_KEYS}, percentile, t.threshold, count(increase) AS point_count,
       count(*) FILTER (increase > t.threshold) AS above_count, above_count / nullif(count(increase), 0) AS above_share,
       n.threshold AS new_threshold, n.threshold / t.threshold AS drift
FROM thresholds t LEFT JOIN {m.thresholds("later")} n USING (metric, {m.SEGMENT_KEYS}, percentile)
LEFT JOIN later USING (metric, {m.SEGMENT_KEYS}) GROUP BY metric, {m.SEGMENT_KEYS}, percentile, t.threshold, n.threshold"""


def _year_alerts(ledger: str) -> str:
    alerts_sql = m.alerts(m.year_breaches(ledger))
    return f"(SELECT {_ALERT_KEYS}, count(*) AS n, max(increase) AS top FROM {alerts_sql} GROUP BY ALL)"


CORRECTION_IMPACT_SQL = f"""
{m.WITH_THRESHOLDS}
SELECT {_ALERT_KEYS}, coalesce(b.n, 0) AS alerts_before, coalesce(a.n, 0) AS alerts_after,
       b.top AS increase_before, a.top AS increase_after,
       CASE WHEN b.n IS NULL THEN 'new' WHEN a.n IS NULL THEN 'withdrawn' ELSE 'kept' END AS impact
FROM {_year_alerts(m.LEDGER)} b FULL JOIN {_year_alerts(m.CORRECTED_LEDGER)} a USING ({_ALERT_KEYS})"""


def _breach_days(visibility_predicate: str) -> str:
    breaches_sql = m.breaches(m.detection_comparison(visible=visibility_predicate))
    return f"(SELECT {_ALERT_KEYS}, min(as_of) AS first_day, count(*) AS n FROM {breaches_sql} GROUP BY ALL)"


LATE_BOOKING_IMPACT_SQL = f"""
{m.WITH_THRESHOLDS}
SELECT {_ALERT_KEYS}, f.first_day AS first_full, l.first_day AS first_live,
       coalesce(f.n, 0) AS full_days, coalesce(l.n, 0) AS live_days,
       CASE WHEN first_live IS NULL THEN 'missed' WHEN first_full IS NULL THEN 'spurious'
            WHEN first_live > first_full THEN 'delayed' ELSE 'timely' END AS impact
FROM {_breach_days("true")} f
FULL JOIN {_breach_days("booked_at IS NULL OR CAST(booked_at AS DATE) <= as_of")} l USING ({_ALERT_KEYS})"""


def _alerts_per_holder(rating_column: str) -> str:
    alerts_sql = m.alerts(
        m.breaches(
            m.detection_comparison(
                m.monitored_trades(m.DETECTION_PERIOD, rating=rating_column)
            )
        )
    )
    return f"(SELECT holder_id, count(*) AS n FROM {alerts_sql} GROUP BY holder_id)"


RATING_CHANGE_IMPACT_SQL = f"""
{m.WITH_THRESHOLDS}
SELECT holder_id, coalesce(c.n, 0) AS current_alerts, coalesce(p.n, 0) AS proposed_alerts,
       proposed_alerts - current_alerts AS alert_change
FROM {_alerts_per_holder("risk_rating")} c FULL JOIN {_alerts_per_holder("proposed_rating")} p USING (holder_id)"""
