"""The valuation reports in plain DuckDB SQL."""

from tidemark.plans import monitor_sql as m

_VALUED = m.valued("ALL", m.YEAR_2017)

ELIGIBLE_TRADES_SQL = f"""
SELECT {m.TRADE_COLUMNS}, settlement_amount, txn_currency, units_confirmed, units_allotted
FROM {m.eligible_trades("ALL", m.YEAR_2017)}"""

HOLDER_DIMENSION_SQL = f"SELECT * FROM {m.holder_dimension()}"

CURRENT_FUNDS_SQL = "SELECT fund_id, base_currency FROM funds WHERE is_latest = 1"

FUND_RULES_SQL = f"SELECT * FROM {m.FUND_RULES}"

DAILY_NAV_SQL = f"SELECT series AS fund_id, day AS effective_date, quote AS nav FROM {m.daily_nav(m.YEAR_2017)}"

DAILY_FX_SQL = f"SELECT series AS currency, day AS effective_date, quote AS rate FROM {m.daily_fx(m.YEAR_2017)}"

VALUATION_FACTORS_SQL = f"""
SELECT {m.TRADE_COLUMNS}, settlement_amount, txn_currency, base_currency, units, nav,
       if(txn_type = '05', 0, txn_fx) AS txn_rate, if(txn_type = '05', base_fx, 0) AS base_rate,
       nav_quoted_on, rate_quoted_on, amount_usd
FROM {_VALUED}"""

UNVALUED_TRADES_SQL = f"""
SELECT {m.TRADE_COLUMNS}, if(txn_type = '05', base_currency, txn_currency) AS needed_currency,
       CASE WHEN txn_type <> '05' AND settlement_amount IS NULL THEN 'no_amount'
            WHEN txn_type = '05' AND nav IS NULL THEN 'no_nav'
            WHEN needed_currency IS NULL THEN 'no_currency' ELSE 'no_rate' END AS reason
FROM {_VALUED} WHERE amount_usd IS NULL"""

CARRIED_QUOTE_VALUATION_SQL = f"""
SELECT {m.TRADE_COLUMNS}, amount_usd,
       if(txn_type = '05', units * n.quote * x.quote, settlement_amount * x.quote) AS carried_usd,
       CAST(CASE WHEN carried_usd IS NOT NULL
                 THEN trade_date - if(txn_type = '05', least(n.quoted_on, x.quoted_on), x.quoted_on) END
            AS INTEGER) AS quote_age_days
FROM {_VALUED} v
LEFT JOIN {m.daily_nav(m.YEAR_2017, carry=True)} n ON n.series = v.fund_id AND n.day = v.trade_date
LEFT JOIN {m.daily_fx(m.YEAR_2017, carry=True)} x
       ON x.series = if(txn_type = '05', base_currency, txn_currency) AND x.day = v.trade_date"""

BELOW_MINIMUM_TRADES_SQL = f"""
SELECT {m.TRADE_COLUMNS}, amount_usd, min_amount * base_fx AS minimum_usd, units, min_units,
       coalesce(amount_usd > 0 AND amount_usd < minimum_usd, false) AS below_amount,
       coalesce(units > 0 AND units < min_units, false) AS below_units
FROM {_VALUED} WHERE below_amount OR below_units"""


def _rule_in_force(rules_table: str, tiebreak_order: str) -> str:
    return f"""(
    SELECT t.position, r.* FROM trades t
    JOIN {rules_table} r ON r.fund_id = t.fund_id AND r.txn_type = t.txn_type AND r.rule_date <= t.trade_date
    QUALIFY row_number() OVER (PARTITION BY t.position ORDER BY rule_date DESC, {tiebreak_order}) = 1)"""


RULES_IN_FORCE_SQL = f"""
WITH trades AS MATERIALIZED (SELECT *, row_number() OVER () AS position FROM {m.eligible_trades("ALL", m.WHOLE_LEDGER)})
SELECT t.txn_id, t.fund_id, t.txn_type, t.trade_date, p.rule_date AS pricing_rule_date, p.price_frequency,
       n.rule_date AS minimum_rule_date, n.min_amount, n.min_units
FROM trades t
LEFT JOIN {_rule_in_force("pricing_rules", "price_frequency DESC NULLS LAST")} p ON p.position = t.position
LEFT JOIN {_rule_in_force(m.MINIMUM_RULES, "min_amount DESC NULLS LAST, min_units DESC NULLS LAST")} n
       ON n.position = t.position"""

_PAIR_QUOTES = f"""
    SELECT [currency, {m.ascii_upper("pair_currency")}] AS series, effective_date AS quoted_on, buy_rate AS quote
    FROM fx_rates WHERE currency IS NOT NULL AND pair_currency IS NOT NULL AND effective_date <= {m.YEAR_2017[1]}"""

CROSS_RATE_VALUATION_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED (SELECT * FROM {m.daily_series(_PAIR_QUOTES)} WHERE day >= {m.YEAR_2017[0]}),
chains(day, path, rate) AS (
    SELECT day, series, quote FROM pairs
    UNION ALL
    SELECT c.day, list_append(c.path, p.series[2]), c.rate * p.quote
    FROM chains c JOIN pairs p ON p.day = c.day AND p.series[1] = c.path[-1]
    WHERE NOT list_contains(c.path, p.series[2]) AND c.path[-1] <> 'USD'),
best AS (
    SELECT day, path[1] AS currency, CAST(len(path) - 1 AS INTEGER) AS hops, rate FROM chains WHERE path[-1] = 'USD'
    QUALIFY row_number() OVER (PARTITION BY day, path[1] ORDER BY len(path), path) = 1)
SELECT txn_id, holder_id, trade_date, txn_currency, hops, rate AS cross_rate, settlement_amount * rate AS amount_usd
FROM {m.eligible_trades("CIB", m.YEAR_2017)} t
ANTI JOIN {m.daily_fx(m.YEAR_2017)} x ON x.series = t.txn_currency AND x.day = t.trade_date
LEFT JOIN best b ON b.currency = t.txn_currency AND b.day = t.trade_date
WHERE txn_currency IS NOT NULL"""

TRANSFER_VALUES_SQL = f"""
SELECT fund_id, trade_date, units, min(holder_id) AS holder_a, max(holder_id) AS holder_b, max(amount_usd) AS amount_usd
FROM {m.valued("ALL", m.WHOLE_LEDGER)}
WHERE txn_type = '05' AND holder_id IS NOT NULL AND fund_id IS NOT NULL AND units <> 0
GROUP BY fund_id, trade_date, units HAVING count(DISTINCT holder_id) = 2"""

TRANSFER_GROUPS_SQL = f"""
WITH RECURSIVE transfers AS MATERIALIZED ({TRANSFER_VALUES_SQL}),
links AS MATERIALIZED (
    SELECT holder_a AS a, holder_b AS b FROM transfers UNION SELECT holder_b, holder_a FROM transfers),
reached(holder_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = holder_id WHERE b > origin),
members AS (SELECT holder_id, min(origin) AS group_id FROM reached GROUP BY holder_id),
totals AS (
    SELECT group_id, count(*) AS group_transfers, coalesce(sum(amount_usd), 0) AS group_usd
    FROM transfers JOIN members ON holder_id = holder_a GROUP BY group_id)
SELECT holder_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE a = holder_id) AS partner_count, group_transfers, group_usd
FROM members JOIN totals USING (group_id)"""

SETTLEMENT_RECONCILIATION_SQL = f"""
SELECT {m.TRADE_COLUMNS}, txn_currency, base_currency, settlement_amount, units * nav * base_fx / txn_fx AS expected_amount,
       settlement_amount / expected_amount AS ratio,
       CASE WHEN coalesce(settlement_amount, 0) = 0 THEN 'no_amount' WHEN settlement_amount < 0 THEN 'negative'
            WHEN ratio > 1.5 THEN 'too_high' WHEN ratio < 1 / 1.5 THEN 'too_low' END AS finding
FROM {m.valued("ALL", m.WHOLE_LEDGER)}
WHERE txn_type <> '05' AND isfinite(expected_amount) AND expected_amount <> 0 AND finding IS NOT NULL"""
