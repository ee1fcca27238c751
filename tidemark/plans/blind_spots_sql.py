"""DuckDB reference SQL for the blind spot reports."""

from tidemark.plans import monitor_sql as m
from tidemark.plans import valuation_sql

# Keep the shortest transfer path for each holder and exposure date.
WATCH_LIST_EXPOSURE_SQL = f"""
WITH RECURSIVE transfers AS MATERIALIZED ({valuation_sql.TRANSFER_VALUES_SQL}),
sources AS MATERIALIZED (SELECT DISTINCT holder_id FROM {m.holder_dimension()} WHERE risk_rating = 'Watch List'),
links AS MATERIALIZED (
    SELECT DISTINCT unnest([holder_a, holder_b]) AS a, unnest([holder_b, holder_a]) AS b, trade_date FROM transfers),
chains(holder_id, arrives_on, hops, source_id) USING KEY (holder_id, arrives_on) AS (
    SELECT holder_id, DATE '-infinity', 0, holder_id FROM sources
    UNION ALL
    SELECT b, trade_date, min(c.hops) + 1, min(c.source_id)
    FROM chains c JOIN links ON a = c.holder_id AND trade_date >= c.arrives_on
    ANTI JOIN recurring.chains known ON known.holder_id = b AND known.arrives_on = trade_date
    GROUP BY b, trade_date),
exposed AS (
    SELECT holder_id, arrives_on AS exposed_on, hops, source_id FROM chains ANTI JOIN sources USING (holder_id)
    QUALIFY arrives_on = min(arrives_on) OVER (PARTITION BY holder_id))
SELECT e.*, count(txn_id) AS redemption_count, CAST(coalesce(sum({m.TICKS}), 0) AS DOUBLE) / 10000 AS redeemed_usd
FROM exposed e LEFT JOIN {m.valued("ALL", m.WHOLE_LEDGER)} v
    ON v.holder_id = e.holder_id AND txn_type = '03' AND trade_date >= exposed_on
GROUP BY ALL"""

CREEPING_INCREASES_SQL = f"""
{m.WITH_SEGMENTS},
levels AS MATERIALIZED (
    SELECT {m.HOLDING_KEYS}, year(trade_date) * 12 + month(trade_date) AS month, sum(ticks) AS total, count(*) AS trades,
           count(*) OVER (PARTITION BY {m.HOLDING_KEYS}) AS n
    FROM {m.monitored_trades(m.WHOLE_LEDGER)} WHERE ticks > 0 GROUP BY 1, 2, 3),
pairs AS (
    SELECT {m.HOLDING_KEYS}, n, b.total * a.trades - a.total * b.trades AS rise,
           pow(b.total / b.trades / (a.total / a.trades), 1 / (b.month - a.month)) AS growth
    FROM levels a JOIN levels b USING ({m.HOLDING_KEYS}, n) WHERE a.month < b.month AND n >= 6)
SELECT {m.HOLDING_KEYS}, n AS month_count,
       count(*) FILTER (rise > 0) AS rising_pairs, count(*) FILTER (rise < 0) AS falling_pairs,
       (rising_pairs - falling_pairs) / sqrt(n * (n - 1) * (2 * n + 5) / 18) AS trend_score,
       list(growth ORDER BY growth)[(count(*) + 1) // 2] AS monthly_growth, trend_score > 1.96 AS creeping
FROM pairs GROUP BY {m.HOLDING_KEYS}, n"""
