"""The control reports in plain DuckDB SQL."""

from tidemark.plans import monitor_sql as m

_MONTH = "strftime(trade_date, '%Y-%m')"
_MONITORED_TYPES = m.eligible_trades("CIB", m.WHOLE_LEDGER)

EXCLUSION_REASONS_SQL = f"""
SELECT coalesce({_MONTH}, 'none') AS trade_month,
       CASE WHEN trade_date IS NULL THEN 'no_date'
            WHEN coalesce(txn_type, '') NOT IN ('02', '03') THEN 'type'
            WHEN txn_type = '02' AND txn_subtype IN ('1', '2', '3') THEN 'subtype'
            WHEN txn_type = '03' AND txn_subtype IN ('4', '5', '6') THEN 'subtype'
            WHEN allotted_flag IS DISTINCT FROM 'Y' THEN 'not_allotted'
            WHEN ref_type IN ('RE', '41') THEN 'ref_type'
            WHEN regexp_matches({m.ascii_upper("remarks")}, 'DIVIDEND|MIGRAT|SIDEPOCKET') THEN 'remarks_word'
            WHEN contains(remarks, 'SP') THEN 'remarks_sp'
            WHEN regexp_matches(remarks, 'sp|Sp|sP') THEN 'remarks_sp_other_case'
            ELSE 'eligible' END AS reason,
       count(*) AS row_count, count(DISTINCT holder_id) AS holder_count
FROM ledger GROUP BY ALL"""

QUOTE_QUALITY_SQL = f"""
WITH quotes AS (
    SELECT *, coalesce(day IS NOT NULL AND isfinite(quote) AND quote > 0, false) AS usable
    FROM (SELECT 'nav' AS kind, fund_id AS series_id, effective_date AS day, nav AS quote FROM fund_prices
          UNION ALL
          SELECT 'fx', currency, effective_date, buy_rate FROM fx_rates WHERE {m.ascii_upper("pair_currency")} = 'USD')
    WHERE series_id IS NOT NULL),
days AS (
    SELECT kind, series_id, day, avg(quote) AS mean, count(DISTINCT quote) AS different,
           lag(day) OVER earlier AS day_before, lag(avg(quote)) OVER earlier AS mean_before
    FROM quotes WHERE usable GROUP BY kind, series_id, day
    WINDOW earlier AS (PARTITION BY kind, series_id ORDER BY day)),
sizes AS (
    SELECT kind, series_id, count(*) AS quote_count, count(*) FILTER (NOT usable) AS rejected_count
    FROM quotes GROUP BY ALL)
SELECT kind, series_id, quote_count, rejected_count, count(day) AS quoted_days,
       count(*) FILTER (different > 1) AS conflict_days, min(day) AS first_date, max(day) AS last_date,
       CAST(max(day - day_before) AS INTEGER) AS longest_gap_days,
       max(if(mean > mean_before, mean / mean_before, mean_before / mean)) AS largest_jump
FROM sizes LEFT JOIN days USING (kind, series_id) GROUP BY ALL"""

BOOKING_DELAYS_SQL = f"""
SELECT * EXCLUDE (sorted), sorted[50 * (len(sorted) - 1) // 100 + 1] AS delay_p50,
       sorted[95 * (len(sorted) - 1) // 100 + 1] AS delay_p95, sorted[99 * (len(sorted) - 1) // 100 + 1] AS delay_p99,
       sorted[-1] AS delay_max
FROM (
    SELECT {_MONTH} AS trade_month, count(*) AS trade_count, count(*) FILTER (delay IS NULL) AS untimed_count,
           count(*) FILTER (delay > 0) AS late_count,
           count(*) FILTER (CAST(booked_at AS DATE) > last_day(trade_date)) AS after_month_end_count,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS sorted
    FROM (SELECT *, CAST(CAST(booked_at AS DATE) - trade_date AS INTEGER) AS delay
          FROM {m.eligible_trades("ALL", m.WHOLE_LEDGER)})
    GROUP BY ALL)"""

WINDOW_CALENDAR_SQL = f"""
WITH bounds AS (
    SELECT as_of, {m.months_before("as_of", 1)} AS lookback_end, lookback_end + 1 AS trigger_start,
           {m.months_before("lookback_end", 12)} + 1 AS lookback_start
    FROM (SELECT {m.date_series(*m.YEAR_2016)} AS as_of))
SELECT as_of, trigger_start, lookback_start, lookback_end,
       count(*) FILTER (trade_date >= trigger_start) AS trigger_trades,
       count(*) FILTER (trade_date <= lookback_end AND trade_date >= {m.YEAR_2016[0]}) AS lookback_trades,
       count(*) FILTER (trade_date <= lookback_end AND trade_date < {m.YEAR_2016[0]}) AS cut_off_trades
FROM bounds LEFT JOIN {_MONITORED_TYPES} ON trade_date BETWEEN lookback_start AND as_of GROUP BY ALL"""

NO_HISTORY_TRADES_SQL = f"""
WITH days AS (
    SELECT {m.HOLDING_KEYS}, trade_date, count(*) AS trade_count FROM {_MONITORED_TYPES}
    WHERE holder_id IS NOT NULL AND fund_id IS NOT NULL GROUP BY ALL),
looked_back AS (
    SELECT *, (SELECT max(e.trade_date) FROM days e
               WHERE e.holder_id = d.holder_id AND e.fund_id = d.fund_id
                 AND e.trade_date < d.trade_date) AS previous_date,
           min(trade_date) OVER (PARTITION BY holder_id) AS first_day
    FROM days d)
SELECT {m.HOLDING_KEYS}, trade_date,
       CASE WHEN previous_date IS NOT NULL THEN 'dormant' WHEN first_day < trade_date THEN 'new_fund'
            ELSE 'new_holder' END AS kind, previous_date, trade_count
FROM looked_back
WHERE previous_date IS NULL OR previous_date <= {m.months_before(m.months_before("trade_date", 1), 12)}"""


def _turnover(grain: str, fund_expr: str, month_expr: str) -> str:
    def sum_ticks(txn_type: str) -> str:
        return f"coalesce(sum({m.TICKS}) FILTER (txn_type = '{txn_type}'), 0)"

    return f"""
    SELECT '{grain}' AS grain, {fund_expr} AS fund_id, {month_expr} AS trade_month, count(*) AS trade_count,
           count(*) FILTER (amount_usd IS NULL) AS unvalued_count, count(DISTINCT holder_id) AS holder_count,
           {sum_ticks("02")} / 10000 AS purchases_usd, {sum_ticks("03")} / 10000 AS redemptions_usd,
           {sum_ticks("05")} / 10000 AS transfers_usd, ({sum_ticks("02")} - {sum_ticks("03")}) / 10000 AS net_usd
    FROM trades GROUP BY 2, 3"""


FUND_TURNOVER_SQL = f"""
WITH trades AS MATERIALIZED (SELECT * FROM {m.valued("ALL", m.WHOLE_LEDGER)} WHERE fund_id IS NOT NULL)
{_turnover("fund_month", "fund_id", _MONTH)} UNION ALL {_turnover("fund", "fund_id", "'all'")}
UNION ALL {_turnover("month", "'all'", _MONTH)} UNION ALL {_turnover("total", "'all'", "'all'")}"""

MONITORING_COVERAGE_SQL = f"""
{m.WITH_THRESHOLDS},
judged AS (
    SELECT v.*, CASE WHEN v.qual_segment IS NULL THEN 'unknown_holder' WHEN fund_id IS NULL THEN 'no_fund'
                     WHEN s.quant_segment IS NULL THEN 'unsegmented' WHEN {m.RISK_TIER_PERCENTILE} IS NULL THEN 'unrated'
                     WHEN c.quant_segment IS NULL THEN 'no_threshold' WHEN amount_usd IS NULL THEN 'unvalued'
                     ELSE 'monitored' END AS status
    FROM {m.valued("CIB", m.DETECTION_PERIOD)} v LEFT JOIN segments s ON s.holder_id = v.holder_id
    LEFT JOIN (SELECT DISTINCT {m.SEGMENT_KEYS} FROM thresholds) c
           ON c.qual_segment = s.qual_segment AND c.quant_segment = s.quant_segment)
SELECT *, trade_count / sum(trade_count) OVER (PARTITION BY trade_month) AS trade_share
FROM (SELECT {_MONTH} AS trade_month, status, count(*) AS trade_count, count(DISTINCT holder_id) AS holder_count,
             coalesce(sum(abs(amount_usd)), 0) AS gross_usd
      FROM judged GROUP BY ALL)"""

# Units are matched LIFO: a purchase's redeemed units are those above the lowest running balance reached after it.
QUICK_REDEMPTIONS_SQL = f"""
WITH days AS (
    SELECT {m.HOLDING_KEYS}, trade_date,
           sum(if(txn_type = '02', ticks, 0)) AS bought, sum(if(txn_type = '03', ticks, 0)) AS sold
    FROM (SELECT *, CAST(floor(10000 * if(units_confirmed > 0, units_confirmed, greatest(units_allotted, 0)) + 0.5)
                         AS HUGEINT) AS ticks
          FROM {m.eligible_trades("CIB", m.WHOLE_LEDGER)})
    GROUP BY ALL),
levels AS (SELECT *, sum(bought - sold) OVER (PARTITION BY {m.HOLDING_KEYS} ORDER BY trade_date) AS level FROM days),
losses AS (
    SELECT {m.HOLDING_KEYS}, p.trade_date AS purchase_date, p.bought, l.trade_date AS day,
           least(p.bought, p.level + p.sold - l.level) AS lost
    FROM levels p JOIN levels l USING ({m.HOLDING_KEYS})
    WHERE p.bought > 0 AND l.trade_date - p.trade_date BETWEEN 0 AND 7)
SELECT {m.HOLDING_KEYS}, purchase_date, bought / 10000 AS purchased_units, max(lost) / 10000 AS redeemed_units,
       max(lost) / bought AS redeemed_share, first(day ORDER BY lost DESC, day) AS last_redeemed_on
FROM losses GROUP BY {m.HOLDING_KEYS}, purchase_date, bought HAVING 2 * max(lost) > bought"""
