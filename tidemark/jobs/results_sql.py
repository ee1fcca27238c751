"""Reference DuckDB SQL that computes each batch job's final output in a single query."""

from tidemark.plans import monitor_sql as m
from tidemark.sources.schemas import SOURCE_TABLES, TABLES

VALUED_TRADES_SQL = f"SELECT {m.VALUED_COLUMNS} FROM {m.valued('ALL', m.YEAR_2017)}"

SNAPSHOT_SLICE_SQL = f"{VALUED_TRADES_SQL} WHERE trade_date BETWEEN DATE '2017-03-16' AND DATE '2017-04-15'"

SNAPSHOT_REFRESH_SQL = (
    f"SELECT {m.VALUED_COLUMNS} FROM {m.valued('ALL', m.YEAR_2017, m.CORRECTED_LEDGER)}"
)

HOLDER_SEGMENTS_SQL = f"SELECT holder_id, quant_segment FROM {m.segments()}"

SEGMENT_THRESHOLDS_SQL = f"{m.WITH_THRESHOLDS} SELECT metric, {m.SEGMENT_KEYS}, percentile, threshold FROM thresholds"

_PIVOT_COLUMNS = ", ".join(
    f"max(threshold) FILTER (metric = '{metric}' AND pct = {pct}) AS {metric}_p{pct}"
    for metric in ("avg", "peak")
    for pct in (50, 75, 95)
)
_PIVOTED_THRESHOLDS = f"(SELECT {m.SEGMENT_KEYS}, {_PIVOT_COLUMNS} FROM thresholds GROUP BY {m.SEGMENT_KEYS})"

THRESHOLDS_WIDE_SQL = f"{m.WITH_THRESHOLDS} SELECT * FROM {_PIVOTED_THRESHOLDS}"

BEHAVIOUR_ALERTS_SQL = f"{m.WITH_THRESHOLDS} SELECT * FROM {m.alerts()} LEFT JOIN {_PIVOTED_THRESHOLDS} USING ({m.SEGMENT_KEYS})"

MONITORING_RUN_SQL = f"""
{m.WITH_THRESHOLDS}, raised AS MATERIALIZED {m.alerts()}
SELECT 'profiles' AS output_name, count(*) AS row_count, count(DISTINCT holder_id) AS holder_count FROM segments
UNION ALL SELECT 'segments', count(*), count(DISTINCT holder_id) FROM segments
UNION ALL SELECT 'thresholds_avg', count(*), NULL FROM thresholds WHERE metric = 'avg'
UNION ALL SELECT 'thresholds_peak', count(*), NULL FROM thresholds WHERE metric = 'peak'
UNION ALL SELECT 'alerts_avg', count(*), count(DISTINCT holder_id) FROM raised WHERE metric = 'avg'
UNION ALL SELECT 'alerts_peak', count(*), count(DISTINCT holder_id) FROM raised WHERE metric = 'peak'"""

_DAILY_BREACHES = " UNION ALL ".join(
    m.breaches(
        m.detection_comparison(
            m.monitored_trades(m.year_ending(day)), m.dates(day, day)
        )
    )
    for day in ("2017-02-01", "2017-02-02", "2017-02-03")
)

DAILY_ALERT_MERGE_SQL = f"{m.WITH_THRESHOLDS} SELECT * FROM {m.alerts(f'({m.breaches()} UNION ALL {_DAILY_BREACHES})')}"

YEAR_ALERT_BACKFILL_SQL = (
    f"{m.WITH_THRESHOLDS} SELECT * FROM {m.alerts(m.year_breaches())}"
)

_QUARTER_ENDS = ("2016-12-31", "2017-03-31", "2017-06-30", "2017-09-30", "2017-12-31")

_SEGMENT_RUNS = " UNION ALL ".join(
    f"SELECT {run} AS run, holder_id, quant_segment FROM {m.segments(m.year_ending(day))}"
    for run, day in enumerate(_QUARTER_ENDS, start=1)
)

SEGMENT_HISTORY_SQL = f"""
SELECT holder_id, CAST({list(_QUARTER_ENDS)}[min(run)] AS DATE) AS valid_from,
       CAST({list(_QUARTER_ENDS)}[max(run) + 1] AS DATE) AS valid_to, quant_segment
FROM (SELECT *, run - row_number() OVER (PARTITION BY holder_id, quant_segment ORDER BY run) AS spell
      FROM ({_SEGMENT_RUNS}))
GROUP BY holder_id, quant_segment, spell"""

ROLLING_THRESHOLDS_SQL = " UNION ALL ".join(
    f"""SELECT DATE '{day}' AS version_date, metric, {m.SEGMENT_KEYS}, percentile, point_count, threshold
        FROM {m.thresholds(m.points(m.year_ending(day), by=m.segments(m.year_ending(day))))}"""
    for day in _QUARTER_ENDS[1:]
)

CORRECTED_LEDGER_SQL = (
    f"SELECT * EXCLUDE (original_amount, correction_id) FROM {m.CORRECTED_LEDGER}"
)

FIELD_CORRECTIONS_SQL = f"""
WITH usable AS (
    SELECT DISTINCT txn_id, settlement_amount, units_confirmed, units_allotted FROM {m.CORRECTIONS}
    WHERE settlement_amount > 0 OR units_confirmed > 0 OR units_allotted > 0),
accepted AS (SELECT * FROM usable QUALIFY count(*) OVER (PARTITION BY txn_id) = 1)
SELECT l.txn_id, if(c.settlement_amount > 0, c.settlement_amount, l.settlement_amount) AS settlement_amount,
       if(c.units_confirmed > 0, c.units_confirmed, l.units_confirmed) AS units_confirmed,
       if(c.units_allotted > 0, c.units_allotted, l.units_allotted) AS units_allotted,
       CASE WHEN c.txn_id IS NOT NULL THEN 'corrected' WHEN l.txn_id IN (SELECT txn_id FROM usable) THEN 'conflict'
            ELSE 'untouched' END AS outcome
FROM {m.LEDGER} l LEFT JOIN accepted c ON c.txn_id = l.txn_id"""

_NEWEST_FIRST = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in ("booked_at", *list(TABLES["ledger"])[1:-1])
)

LEDGER_UPSERT_SQL = f"""
SELECT * FROM {m.LEDGER} QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY {_NEWEST_FIRST}) = 1"""

_KEY_COLUMNS = ("holder_id", "fund_id", "txn_type", "currency", "pair_currency")


def _build_validation_subqueries(table: str) -> dict[str, str]:
    """Map each of a table's data quality checks to a scalar subquery that counts the failing rows."""
    columns = list(TABLES[table])
    keys = [name for name in columns if name.endswith("_date") or name in _KEY_COLUMNS]
    relation = (
        "(SELECT * FROM funds WHERE is_latest = 1)" if table == "funds" else table
    )
    conditions = {"missing_key": " OR ".join(f"{key} IS NULL" for key in keys)}
    if table in ("fund_prices", "fx_rates"):
        conditions["bad_quote"] = (
            f"{columns[-1]} IS NULL OR NOT isfinite({columns[-1]}) OR {columns[-1]} <= 0"
        )
    if table in ("ledger", "holder_info"):
        holder_exists = "EXISTS (FROM holders h WHERE h.holder_id = t.holder_id)"
        conditions["unknown_holder"] = (
            f"t.holder_id IS NOT NULL AND NOT {holder_exists}"
        )
    if "fund_id" in columns and table != "funds":
        fund_exists = (
            "EXISTS (FROM funds f WHERE f.fund_id = t.fund_id AND is_latest = 1)"
        )
        conditions["unknown_fund"] = f"t.fund_id IS NOT NULL AND NOT {fund_exists}"
    checks = {
        name: f"SELECT count(*) FROM {table} t WHERE {condition}"
        for name, condition in conditions.items()
    }
    checks["repeated_row"] = (
        f"SELECT (SELECT count(*) FROM {table}) - count(*) FROM (SELECT DISTINCT * FROM {table})"
    )
    if table in ("ledger", "holder_info", "funds"):
        duplicate_keys = (
            f"SELECT {columns[0]} FROM {relation} GROUP BY 1 HAVING count(*) > 1"
        )
        checks["repeated_key"] = (
            f"SELECT count(*) FROM {relation} WHERE {columns[0]} IN ({duplicate_keys})"
        )
    return checks


SOURCE_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, (SELECT count(*) FROM {table}) AS row_count,
               ({count_sql}) AS failed_rows"""
    for table in SOURCE_TABLES
    for check, count_sql in _build_validation_subqueries(table).items()
)


def _build_trade_counts_sql(
    period: m.DateRange, as_of_range: m.DateRange, group_keys: str, no_history: int
) -> str:
    return f"""(
    SELECT as_of, {group_keys}, count(*) FILTER (trade_date > m) AS trigger_count,
           nullif(count(*) FILTER (trade_date <= m), 0) AS earlier,
           count(DISTINCT strftime(trade_date, '%Y-%m')) FILTER (trade_date <= m) AS months,
           earlier / months AS usual_count,
           CASE WHEN earlier IS NULL THEN {no_history}
                WHEN trigger_count * months > earlier THEN trigger_count * months / earlier ELSE 0 END AS increase
    FROM (SELECT as_of, {m.months_before("as_of", 1)} AS m FROM (SELECT {m.date_series(*as_of_range)} AS as_of))
    JOIN {m.monitored_trades(period)} ON trade_date > {m.months_before("m", 12)} AND trade_date <= as_of
    GROUP BY as_of, {group_keys} HAVING trigger_count > 0)"""


_MONITORING_KEYS = f"{m.SEGMENT_KEYS}, risk_rating, {m.HOLDING_KEYS}"

FREQUENCY_ALERTS_SQL = f"""
{m.WITH_SEGMENTS},
points AS (
    SELECT DISTINCT 'count' AS metric, {m.SEGMENT_KEYS}, {m.HOLDING_KEYS}, trigger_count, usual_count, increase
    FROM {_build_trade_counts_sql(m.YEAR_2016, m.YEAR_2016, f"{m.SEGMENT_KEYS}, {m.HOLDING_KEYS}", 0)} WHERE increase > 0)
SELECT {_MONITORING_KEYS}, min(as_of) AS first_as_of, max(as_of) AS last_as_of, trigger_count, usual_count, increase, threshold
FROM {_build_trade_counts_sql(m.DETECTION_PERIOD, m.DETECTION_DAYS, _MONITORING_KEYS, 1_000_000)}
JOIN {m.thresholds("points")} USING ({m.SEGMENT_KEYS})
WHERE percentile = CAST({m.RISK_TIER_PERCENTILE} AS DOUBLE) AND increase > threshold GROUP BY ALL"""

_BOOKING_COLUMNS = f"{m.TRADE_COLUMNS}, settlement_amount, txn_currency"

# Match each reversal to the most recent preceding original that is still unmatched (LIFO).
REVERSAL_MATCHING_SQL = f"""
WITH reversals AS (
    SELECT DISTINCT {_BOOKING_COLUMNS} FROM {m.LEDGER}
    WHERE ref_type = 'RE' AND allotted_flag = 'Y' AND txn_type IN ('02', '03')),
originals AS (SELECT DISTINCT {_BOOKING_COLUMNS} FROM {m.eligible_trades("CIB", m.WHOLE_LEDGER)} WHERE settlement_amount > 0),
events AS MATERIALIZED (
    SELECT *, settlement_amount * step AS amount, row_number() OVER alike AS place, sum(step) OVER alike AS balance
    FROM (SELECT *, 1 AS step FROM originals UNION ALL SELECT *, -1 FROM reversals)
    WINDOW alike AS (PARTITION BY {m.HOLDING_KEYS}, txn_type, txn_currency, settlement_amount * step
                     ORDER BY trade_date NULLS FIRST, step DESC, txn_id))
SELECT r.* EXCLUDE (step, amount, place, balance), o.txn_id AS original_txn_id, o.trade_date AS original_date
FROM (SELECT * FROM events WHERE step < 0) r
ASOF LEFT JOIN (SELECT * REPLACE (balance - 1 AS balance) FROM events WHERE step > 0) o
    USING ({m.HOLDING_KEYS}, txn_type, txn_currency, amount, balance, place)"""

PSEUDONYMISED_REGISTER_SQL = f"""
SELECT * REPLACE (
           sha256('example|txn_id|' || txn_id) AS txn_id, sha256('example|holder_id|' || holder_id) AS holder_id,
           list_filter(['DIVIDEND', 'MIGRAT', 'SIDEPOCKET', 'SP'],
                       lambda word: contains({m.ascii_upper("remarks")}, word))[1] AS remarks),
       EXISTS (SELECT 1 FROM holders h WHERE h.holder_id = l.holder_id) AS registered,
       (SELECT count(*) FROM corrections c WHERE c.txn_id = l.txn_id) AS correction_count
FROM ledger l"""
