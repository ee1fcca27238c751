"""The monitor's stages in plain DuckDB SQL, as query fragments shared by every ``*_sql`` module.

The SQL favours readability over speed and deliberately differs from the Spark plans. It duplicates trade rows
where Spark uses weights, and range-joins as-of dates to trades where Spark uses running sums. Dates
are SQL expressions, and the source tables must be registered as views with the same names.
"""

from __future__ import annotations

from collections.abc import Sequence

DateRange = tuple[str, str]


def dates(start: str, end: str) -> DateRange:
    return f"DATE '{start}'", f"DATE '{end}'"


def year_ending(end: str) -> DateRange:
    return f"(CAST(DATE '{end}' - INTERVAL 1 YEAR AS DATE) + 1)", f"DATE '{end}'"


YEAR_2016 = dates("2016-01-01", "2016-12-31")
YEAR_2017 = dates("2017-01-01", "2017-12-31")
DETECTION_PERIOD = dates("2016-02-01", "2017-01-31")
DETECTION_DAYS = dates("2016-12-31", "2017-01-31")
FULL_HISTORY = dates("2015-12-01", "2017-12-31")
WHOLE_LEDGER = (
    "(SELECT min(trade_date) FROM ledger)",
    "(SELECT max(trade_date) FROM ledger)",
)

SEGMENT_KEYS = "qual_segment, quant_segment"
HOLDING_KEYS = "holder_id, fund_id"
TRADE_COLUMNS = "txn_id, holder_id, fund_id, trade_date, txn_type"
VALUED_COLUMNS = f"{TRADE_COLUMNS}, qual_segment, risk_rating, price_frequency, min_amount, min_units, amount_usd"
RISK_TIER_PERCENTILE = "CASE risk_rating WHEN 'White List' THEN 0.95 WHEN 'Standard List' THEN 0.75 WHEN 'Watch List' THEN 0.5 END"
NO_HISTORY = "coalesce(lookback_value, 0) = 0"


def nullify_non_finite(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
        for column in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


LEDGER = nullify_non_finite(
    "ledger", "settlement_amount", "units_confirmed", "units_allotted"
)
CORRECTIONS = nullify_non_finite(
    "corrections", "settlement_amount", "units_confirmed", "units_allotted"
)
MINIMUM_RULES = nullify_non_finite("minimum_rules", "min_amount", "min_units")

CORRECTED_LEDGER = f"""(
    SELECT l.* REPLACE (CASE WHEN c.txn_id IS NULL THEN l.settlement_amount ELSE c.settlement_amount END
                        AS settlement_amount),
           c.txn_id IS NOT NULL AS corrected, l.settlement_amount AS original_amount, c.correction_id
    FROM {LEDGER} l LEFT JOIN (
        SELECT * FROM {CORRECTIONS}
        WHERE settlement_amount > 0 OR units_confirmed > 0 OR units_allotted > 0
        QUALIFY 1 = row_number() OVER (PARTITION BY txn_id ORDER BY
            CASE WHEN units_allotted > 0 THEN 3 WHEN units_confirmed > 0 THEN 2 ELSE 1 END DESC, correction_id DESC)
    ) c ON c.txn_id = l.txn_id)"""


def date_series(start: str, end: str) -> str:
    return f"CAST(unnest(generate_series({start}, {end}, INTERVAL 1 DAY)) AS DATE)"


def ascii_upper(expr: str) -> str:
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def months_before(date_expr: str, months: int) -> str:
    return f"CAST({date_expr} - INTERVAL {months} MONTH AS DATE)"


def eligible_trades(scenario: str, period: DateRange, ledger: str = LEDGER) -> str:
    return f"""(
    SELECT * FROM {ledger}
    WHERE trade_date BETWEEN {period[0]} AND {period[1]}
      AND CASE txn_type WHEN '02' THEN coalesce(txn_subtype, '') NOT IN ('1', '2', '3')
                        WHEN '03' THEN coalesce(txn_subtype, '') NOT IN ('4', '5', '6')
                        WHEN '05' THEN coalesce(txn_subtype, '') <> '9' AND '{scenario}' = 'ALL' END
      AND NOT regexp_matches({ascii_upper("coalesce(remarks, '')")}, 'DIVIDEND|MIGRAT|SIDEPOCKET|SP')
      AND allotted_flag = 'Y' AND coalesce(ref_type, '') NOT IN ('RE', '41'))"""


def holder_dimension(rating: str = "risk_rating") -> str:
    return f"""(
    SELECT h.holder_id,
           if(coalesce(holder_type, 'Individual') = 'Individual', 'Individual', 'Corporate') AS qual_segment,
           coalesce(i.{rating}, 'Standard List') AS risk_rating
    FROM holders h LEFT JOIN holder_info i ON i.holder_id = h.holder_id)"""


def _latest_rules(rules_table: str) -> str:
    return f"""(
    SELECT * FROM {rules_table} r
    WHERE rule_date = (SELECT max(rule_date) FROM {rules_table} s WHERE s.fund_id = r.fund_id AND s.txn_type = r.txn_type))"""


FUND_RULES = f"""(
    SELECT fund_id, txn_type, price_frequency, min_amount, min_units
    FROM {_latest_rules("pricing_rules")} FULL JOIN {_latest_rules(MINIMUM_RULES)} USING (fund_id, txn_type))"""


def daily_series(quotes_sql: str, end: str = "max(quoted_on)") -> str:
    """Average (series, quoted_on, quote) by day and forward-fill to (series, day, quoted_on, quote_count, quote)."""
    return f"""(
    WITH means AS (
        SELECT series, quoted_on, count(*) AS quote_count, avg(quote) AS quote FROM ({quotes_sql})
        WHERE series IS NOT NULL AND quoted_on IS NOT NULL AND isfinite(quote) AND quote > 0 GROUP BY ALL),
    days AS (SELECT series, {date_series("min(quoted_on)", end)} AS day FROM means GROUP BY series)
    SELECT d.series, d.day, m.quoted_on, m.quote_count, m.quote
    FROM days d ASOF JOIN means m ON m.series = d.series AND m.quoted_on <= d.day)"""


def daily_nav(period: DateRange, carry: bool = False) -> str:
    quotes_sql = f"""SELECT fund_id AS series, effective_date AS quoted_on, nav AS quote
                 FROM fund_prices WHERE effective_date <= {period[1]}"""
    return daily_series(quotes_sql, period[1]) if carry else daily_series(quotes_sql)


def daily_fx(period: DateRange, carry: bool = False) -> str:
    quotes_sql = f"""SELECT currency AS series, effective_date AS quoted_on, buy_rate AS quote
                 FROM fx_rates WHERE effective_date <= {period[1]} AND {ascii_upper("pair_currency")} = 'USD'
                 UNION ALL SELECT 'USD', {date_series(f"least({period[0]}, {period[1]} - 730)", period[1])}, 1"""
    return daily_series(quotes_sql, period[1]) if carry else daily_series(quotes_sql)


def valued(
    scenario: str, period: DateRange, ledger: str = LEDGER, rating: str = "risk_rating"
) -> str:
    return f"""(
    WITH fx AS {daily_fx(period)}
    SELECT t.*, h.qual_segment, h.risk_rating, f.base_currency, r.price_frequency, r.min_amount, r.min_units,
           CASE WHEN units_confirmed > 0 THEN units_confirmed
                WHEN units_allotted > 0 THEN units_allotted ELSE 0 END AS units,
           n.quote AS nav, n.quoted_on AS nav_quoted_on, x.quote AS txn_fx, b.quote AS base_fx,
           if(t.txn_type = '05', b.quoted_on, x.quoted_on) AS rate_quoted_on,
           if(t.txn_type = '05', units * n.quote * b.quote, settlement_amount * x.quote) AS amount_usd
    FROM {eligible_trades(scenario, period, ledger)} t
    LEFT JOIN {holder_dimension(rating)} h ON h.holder_id = t.holder_id
    LEFT JOIN funds f ON f.fund_id = t.fund_id AND f.is_latest = 1
    LEFT JOIN {FUND_RULES} r ON r.fund_id = t.fund_id AND r.txn_type = t.txn_type
    LEFT JOIN {daily_nav(period)} n ON n.series = t.fund_id AND n.day = t.trade_date
    LEFT JOIN fx x ON x.series = t.txn_currency AND x.day = t.trade_date
    LEFT JOIN fx b ON b.series = f.base_currency AND b.day = t.trade_date)"""


TICKS = "CAST(floor(amount_usd * 10000 + 0.5) AS HUGEINT)"


def profiles(period: DateRange = YEAR_2017) -> str:
    return f"""(
    SELECT holder_id, qual_segment, CAST(coalesce(sum({TICKS}), 0) AS DOUBLE) / 10000 AS total_amount,
           count(*) AS trade_count, count(DISTINCT trade_date) AS trade_days,
           total_amount / trade_days AS avg_daily_amount, trade_count / trade_days AS avg_daily_count
    FROM {valued("ALL", period)} WHERE qual_segment IS NOT NULL GROUP BY holder_id, qual_segment)"""


def quant_segment_expr(mean_amount: str, mean_count: str) -> str:
    """Build the quantitative segment expression. A rounding tolerance keeps values equal to the mean in High."""
    return f"""if(avg_daily_amount >= {mean_amount} - 1e-13 * abs({mean_amount}), 'High', 'Low') || ' Value '
            || if(avg_daily_count >= {mean_count} - 1e-13 * {mean_count}, 'High', 'Low') || ' Volume'"""


def segments(period: DateRange = YEAR_2017) -> str:
    return f"""(
    SELECT *, {quant_segment_expr("mean_amount", "mean_count")} AS quant_segment
    FROM (SELECT *, avg(avg_daily_amount) OVER peers AS mean_amount, avg(avg_daily_count) OVER peers AS mean_count
          FROM {profiles(period)} WINDOW peers AS (PARTITION BY qual_segment)))"""


def monitored_trades(
    period: DateRange,
    ledger: str = LEDGER,
    rating: str = "risk_rating",
    by: str = "segments",
) -> str:
    return f"""(
    SELECT v.* EXCLUDE (amount_usd), s.quant_segment, {TICKS} AS ticks, CAST({TICKS} AS DOUBLE) / 10000 AS amount_usd
    FROM {valued("CIB", period, ledger, rating)} v JOIN {by} s ON s.holder_id = v.holder_id
    WHERE fund_id IS NOT NULL)"""


def _increase(
    trigger_col: str, lookback_col: str, ratio_expr: str, no_history_increase: int
) -> str:
    return f"""CAST(CASE WHEN {trigger_col} > 0 AND coalesce({lookback_col}, 0) = 0 THEN {no_history_increase}
                         WHEN {trigger_col} > {lookback_col} THEN {ratio_expr} ELSE 0 END AS DOUBLE)"""


def comparison(
    trades_sql: str,
    days: DateRange,
    group_keys: str,
    no_history_increase: int,
    months: Sequence[int] = (1, 12),
    visible: str = "true",
) -> str:
    ratio_expr = "CAST(trigger_sum * lookback_n AS DOUBLE) / CAST(lookback_sum * trigger_n AS DOUBLE)"
    return f"""(
    WITH bounds AS (
        SELECT as_of, {months_before("as_of", months[0])} AS m, {months_before("m", months[1])} AS y
        FROM (SELECT {date_series(*days)} AS as_of)),
    sums AS (
        SELECT as_of, {group_keys},
               sum(ticks) FILTER (trade_date > m) AS trigger_sum, count(ticks) FILTER (trade_date > m) AS trigger_n,
               sum(ticks) FILTER (trade_date <= m) AS lookback_sum, count(ticks) FILTER (trade_date <= m) AS lookback_n,
               CAST(max(ticks) FILTER (trade_date = as_of) AS DOUBLE) AS trigger_max,
               CAST(max(ticks) FILTER (trade_date <= m) AS DOUBLE) AS lookback_max
        FROM bounds JOIN {trades_sql} ON trade_date > y AND trade_date <= as_of
        WHERE {visible} GROUP BY as_of, {group_keys} HAVING bool_or(trade_date > m))
    SELECT as_of, {group_keys},
           CAST(trigger_sum AS DOUBLE) / trigger_n / 10000 AS trigger_avg, trigger_max / 10000 AS trigger_peak,
           CAST(lookback_sum AS DOUBLE) / lookback_n / 10000 AS lookback_avg, lookback_max / 10000 AS lookback_peak,
           {_increase("trigger_avg", "lookback_avg", ratio_expr, no_history_increase)} AS increase_avg,
           {_increase("trigger_peak", "lookback_peak", "trigger_max / lookback_max", no_history_increase)} AS increase_peak
    FROM sums)"""


def increases(comparison_sql: str, group_keys: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT as_of, {group_keys}, unnest(['avg', 'peak']) AS metric, unnest([trigger_avg, trigger_peak]) AS trigger_value,
               unnest([lookback_avg, lookback_peak]) AS lookback_value,
               unnest([increase_avg, increase_peak]) AS increase
        FROM {comparison_sql})
    WHERE increase > 0)"""


def points(
    period: DateRange = YEAR_2016,
    keys: str = HOLDING_KEYS,
    months: Sequence[int] = (1, 12),
    by: str = "segments",
) -> str:
    group_keys = f"{SEGMENT_KEYS}, {keys}"
    return f"""(
    SELECT metric, {group_keys}, min(as_of) AS first_as_of, trigger_value, lookback_value, max(increase) AS increase
    FROM {increases(comparison(monitored_trades(period, by=by), period, group_keys, 0, months), group_keys)}
    GROUP BY metric, {group_keys}, trigger_value, lookback_value)"""


def thresholds(points_sql: str, percentiles: Sequence[int] = (50, 75, 95)) -> str:
    return f"""(
    SELECT metric, {SEGMENT_KEYS}, pct, CAST(pct AS DOUBLE) / 100 AS percentile, len(sorted) AS point_count,
           sorted[pct * (len(sorted) - 1) // 100 + 1] AS threshold
    FROM (SELECT metric, {SEGMENT_KEYS}, list(increase ORDER BY increase) AS sorted, unnest({list(percentiles)}) AS pct
          FROM {points_sql} GROUP BY metric, {SEGMENT_KEYS}))"""


def detection_comparison(
    trades_sql: str = monitored_trades(DETECTION_PERIOD),
    days: DateRange = DETECTION_DAYS,
    keys: str = HOLDING_KEYS,
    months: Sequence[int] = (1, 12),
    visible: str = "true",
) -> str:
    return comparison(
        trades_sql,
        days,
        f"{SEGMENT_KEYS}, risk_rating, {keys}",
        1_000_000,
        months,
        visible,
    )


def breaches(
    comparison_sql: str = detection_comparison(),
    keys: str = HOLDING_KEYS,
    limits: str = "thresholds",
) -> str:
    return f"""(
    SELECT i.*, percentile, threshold
    FROM {increases(comparison_sql, f"{SEGMENT_KEYS}, risk_rating, {keys}")} i JOIN {limits} USING (metric, {SEGMENT_KEYS})
    WHERE percentile = CAST({RISK_TIER_PERCENTILE} AS DOUBLE) AND increase > threshold)"""


def alerts(breaches_sql: str = breaches(), keys: str = HOLDING_KEYS) -> str:
    return f"""(
    SELECT metric, {SEGMENT_KEYS}, risk_rating, {keys}, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
           trigger_value, lookback_value, max(increase) AS increase
    FROM {breaches_sql} GROUP BY metric, {SEGMENT_KEYS}, risk_rating, {keys}, trigger_value, lookback_value)"""


def year_breaches(ledger: str = LEDGER) -> str:
    return breaches(
        detection_comparison(monitored_trades(FULL_HISTORY, ledger), YEAR_2017)
    )


# WITH clauses that define the "segments" and "thresholds" CTEs referenced by the fragments above.
WITH_SEGMENTS = f"WITH segments AS MATERIALIZED {segments()}"
WITH_THRESHOLDS = f"{WITH_SEGMENTS}, thresholds AS MATERIALIZED {thresholds(points())}"
