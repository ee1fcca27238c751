"""The trade size model in plain DuckDB SQL, with the standard deviation computed directly from the residuals."""

from tidemark.plans import monitor_sql as m


def _build_trading_days_sql(period: m.DateRange, days: m.DateRange) -> str:
    return f"""(
    SELECT *, ln(lookback_avg) AS x, ln(trigger_peak) AS v
    FROM {m.detection_comparison(m.monitored_trades(period), days)} WHERE trigger_peak > 0 AND lookback_avg > 0)"""


TRADE_SIZE_MODEL_SQL = f"""
{m.WITH_SEGMENTS}, training AS MATERIALIZED {_build_trading_days_sql(m.YEAR_2016, m.YEAR_2016)},
fitted AS (
    SELECT {m.SEGMENT_KEYS}, regr_intercept(v, x) AS a, regr_slope(v, x) AS b FROM training
    GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT x) > 1),
lines AS (
    SELECT {m.SEGMENT_KEYS}, a, b, sqrt(sum(pow(v - a - b * x, 2)) / (count(*) - 2)) AS s
    FROM training JOIN fitted USING ({m.SEGMENT_KEYS}) GROUP BY {m.SEGMENT_KEYS}, a, b HAVING s >= 0.000001)
SELECT as_of, {m.SEGMENT_KEYS}, risk_rating, {m.HOLDING_KEYS}, trigger_peak, lookback_avg,
       exp(a + b * x) AS expected_peak, (v - a - b * x) / s AS surprise
FROM {_build_trading_days_sql(m.DETECTION_PERIOD, m.dates("2017-01-01", "2017-01-31"))} LEFT JOIN lines USING ({m.SEGMENT_KEYS})"""
