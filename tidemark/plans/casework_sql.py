"""DuckDB reference SQL for the investigator and auditor reports."""

from tidemark.plans import monitor_sql as m

ALERT_EVIDENCE_SQL = f"""
{m.WITH_THRESHOLDS},
raised AS (SELECT *, {m.months_before("first_as_of", 1)} AS m, {m.months_before("m", 12)} AS y FROM {m.alerts()})
SELECT metric, risk_rating, {m.HOLDING_KEYS}, first_as_of, if(trade_date <= m, 'lookback', 'trigger') AS window_name,
       txn_id, trade_date, txn_type, amount_usd
FROM raised JOIN {m.monitored_trades(m.DETECTION_PERIOD)} USING (risk_rating, {m.HOLDING_KEYS})
WHERE trade_date > y AND trade_date <= first_as_of
  AND (trade_date <= m OR metric = 'avg' OR trade_date = first_as_of)"""

ALERT_EPISODES_SQL = f"""
{m.WITH_THRESHOLDS},
numbered AS (
    SELECT *, as_of - CAST(dense_rank() OVER (PARTITION BY {m.HOLDING_KEYS} ORDER BY as_of) AS INTEGER) AS episode
    FROM {m.year_breaches()})
SELECT {m.HOLDING_KEYS}, min(as_of) AS start_date, max(as_of) AS end_date, count(DISTINCT as_of) AS day_count,
       count(DISTINCT as_of) FILTER (metric = 'avg') AS avg_days,
       count(DISTINCT as_of) FILTER (metric = 'peak') AS peak_days, max(trigger_value) AS largest_trigger
FROM numbered GROUP BY {m.HOLDING_KEYS}, episode"""

REVIEW_HIT_RATES_SQL = f"""
{m.WITH_THRESHOLDS},
judged AS (
    SELECT coalesce(s.quant_segment, 'none') AS quant_segment,
           suspicious = 1 AS suspected, b.as_of IS NOT NULL AS flagged
    FROM case_reviews r LEFT JOIN segments s ON s.holder_id = r.holder_id
    LEFT JOIN (SELECT DISTINCT {m.HOLDING_KEYS}, as_of FROM {m.year_breaches()}) b
           ON b.holder_id = r.holder_id AND b.fund_id = r.fund_id AND b.as_of = r.activity_date
    WHERE year(activity_date) = 2017 AND suspicious IN (0, 1))
SELECT quant_segment, count(*) FILTER (flagged AND suspected) AS true_positives,
       count(*) FILTER (flagged AND NOT suspected) AS false_positives,
       count(*) FILTER (NOT flagged AND suspected) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT suspected) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS hit_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS catch_rate
FROM judged GROUP BY quant_segment"""

INVESTIGATION_QUEUE_SQL = f"""
{m.WITH_THRESHOLDS}
SELECT risk_rating, holder_id,
       CAST(row_number() OVER (PARTITION BY risk_rating ORDER BY max(trigger_value) DESC, count(*) DESC, holder_id)
            AS INTEGER) AS queue_rank,
       count(*) AS alert_count, count(DISTINCT fund_id) AS fund_count,
       count(*) FILTER ({m.NO_HISTORY}) AS no_history_count,
       max(trigger_value) AS largest_trigger, min(first_as_of) AS first_as_of
FROM {m.alerts()} GROUP BY risk_rating, holder_id QUALIFY queue_rank <= 100"""

ALERT_RATES_SQL = f"""
{m.WITH_THRESHOLDS}, compared AS MATERIALIZED {m.detection_comparison()}
SELECT {m.SEGMENT_KEYS}, risk_rating, compared_holders, count(DISTINCT holder_id) AS alerted_holders,
       count(*) FILTER (metric = 'avg') AS avg_alerts, count(*) FILTER (metric = 'peak') AS peak_alerts,
       count(metric) FILTER ({m.NO_HISTORY}) AS no_history_alerts, alerted_holders / compared_holders AS alert_rate
FROM (SELECT {m.SEGMENT_KEYS}, risk_rating, count(DISTINCT holder_id) AS compared_holders FROM compared GROUP BY ALL)
LEFT JOIN {m.alerts(m.breaches("compared"))} USING ({m.SEGMENT_KEYS}, risk_rating)
GROUP BY {m.SEGMENT_KEYS}, risk_rating, compared_holders"""

INCREASE_SCORES_SQL = f"""
{m.WITH_SEGMENTS}, points AS MATERIALIZED {m.points()},
risen AS MATERIALIZED {m.increases(m.detection_comparison(), f"{m.SEGMENT_KEYS}, risk_rating, {m.HOLDING_KEYS}")},
ranks AS (
    SELECT metric, {m.SEGMENT_KEYS}, r.increase, count(p.increase) AS point_count,
           count(*) FILTER (p.increase < r.increase) AS points_below
    FROM (SELECT DISTINCT metric, {m.SEGMENT_KEYS}, increase FROM risen) r LEFT JOIN points p USING (metric, {m.SEGMENT_KEYS})
    GROUP BY ALL)
SELECT as_of, metric, {m.SEGMENT_KEYS}, risk_rating, {m.HOLDING_KEYS}, increase, point_count, points_below,
       points_below / nullif(point_count, 0) AS score
FROM risen JOIN ranks USING (metric, {m.SEGMENT_KEYS}, increase)"""

NEAR_MISS_SAMPLE_SQL = f"""
{m.WITH_THRESHOLDS},
candidates AS (
    SELECT metric, risk_rating, {m.HOLDING_KEYS}, max(increase) AS largest_increase, threshold
    FROM {m.increases(m.detection_comparison(), f"{m.SEGMENT_KEYS}, risk_rating, {m.HOLDING_KEYS}")}
    JOIN thresholds USING (metric, {m.SEGMENT_KEYS}) WHERE percentile = CAST({m.RISK_TIER_PERCENTILE} AS DOUBLE)
    GROUP BY ALL HAVING max(increase) <= threshold)
SELECT metric, risk_rating,
       CAST(row_number() OVER (stratum ORDER BY sha256(holder_id || '|' || fund_id), holder_id) AS INTEGER) AS draw,
       {m.HOLDING_KEYS}, largest_increase, threshold, count(*) OVER stratum AS candidate_count
FROM candidates WINDOW stratum AS (PARTITION BY metric, risk_rating) QUALIFY draw <= 25"""
