"""DuckDB reference SQL for the intermediate stages between valued trades and alerts."""

from tidemark.plans import monitor_sql as m

MONITORED_TRADES_SQL = f"""
{m.WITH_SEGMENTS} SELECT {m.TRADE_COLUMNS}, {m.SEGMENT_KEYS}, risk_rating, amount_usd FROM {m.monitored_trades(m.DETECTION_PERIOD)}"""

RANGE_AGGREGATE_SQL = f"""
{m.WITH_SEGMENTS},
phased AS (
    SELECT * EXCLUDE (risk_rating), unnest(['detection', 'thresholds']) AS phase, unnest([risk_rating, 'any']) AS rating
    FROM {m.monitored_trades(m.DETECTION_PERIOD)} WHERE year(trade_date) = 2016)
SELECT phase, {m.SEGMENT_KEYS}, rating AS risk_rating, {m.HOLDING_KEYS}, count(*) AS trade_count,
       sum(ticks) / count(ticks) / 10000 AS avg_amount, max(amount_usd) AS peak_amount
FROM phased GROUP BY ALL"""

BEHAVIOUR_COMPARISON_SQL = f"{m.WITH_SEGMENTS} SELECT * FROM {m.detection_comparison()}"

CALIBRATION_POINTS_SQL = f"{m.WITH_SEGMENTS} SELECT * FROM {m.points()}"

DAILY_BREACHES_SQL = f"""
{m.WITH_THRESHOLDS}
SELECT as_of, metric, {m.SEGMENT_KEYS}, risk_rating, {m.HOLDING_KEYS},
       trigger_value, lookback_value, increase, percentile, threshold
FROM {m.breaches()}"""


def _alerts_by_keys(keys: str) -> str:
    return f"""
    {m.WITH_SEGMENTS}, thresholds AS MATERIALIZED {m.thresholds(m.points(keys=keys))}
    SELECT * FROM {m.alerts(m.breaches(m.detection_comparison(keys=keys), keys), keys)}"""


ALERTS_BY_TRADE_TYPE_SQL = _alerts_by_keys(f"{m.HOLDING_KEYS}, txn_type")

CROSS_FUND_ALERTS_SQL = _alerts_by_keys("holder_id")
