"""The reports on profiles and segments in plain DuckDB SQL."""

from tidemark.plans import monitor_sql as m

HOLDER_PROFILES_SQL = f"SELECT * FROM {m.profiles()}"

PEER_MEANS_SQL = f"""
SELECT qual_segment, count(*) AS holder_count, avg(avg_daily_amount) AS mean_daily_amount,
       avg(avg_daily_count) AS mean_daily_count,
       count(*) FILTER (quant_segment LIKE 'High Value%') AS high_value_holders,
       count(*) FILTER (quant_segment LIKE '%High Volume') AS high_volume_holders
FROM {m.segments()} GROUP BY qual_segment"""

SEGMENT_MIGRATION_SQL = f"""
SELECT *, holder_count / sum(holder_count) OVER (PARTITION BY qual_segment, from_segment) AS holder_share
FROM (SELECT qual_segment, coalesce(a.quant_segment, 'none') AS from_segment,
             coalesce(b.quant_segment, 'none') AS to_segment, count(*) AS holder_count
      FROM {m.segments(m.YEAR_2016)} a FULL JOIN {m.segments()} b USING (holder_id, qual_segment) GROUP BY 1, 2, 3)"""


def _trim_outliers(measure_col: str) -> str:
    """Build a subquery that iteratively drops high outliers until none are found, returning the remaining holders."""
    return f"""(
    WITH RECURSIVE passes(pass, holder_id, qual_segment, x) AS (
        SELECT 0, holder_id, qual_segment, {measure_col} FROM profiles
        UNION ALL
        SELECT pass + 1, holder_id, qual_segment, x
        FROM (SELECT *, max(x) OVER peers AS top,
                     avg(x) OVER peers + 3 * stddev_pop(x) OVER peers + 1e-12 * max(abs(x)) OVER peers AS fence
              FROM passes WINDOW peers AS (PARTITION BY qual_segment))
        WHERE top > fence AND x <= fence)
    SELECT * FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY qual_segment))"""


TRIMMED_PEER_SEGMENTS_SQL = f"""
WITH profiles AS MATERIALIZED {m.profiles()},
marked AS (
    SELECT p.*, avg(a.x) OVER peers AS amount_cutoff, avg(c.x) OVER peers AS count_cutoff,
           a.x IS NULL AS amount_trimmed, c.x IS NULL AS count_trimmed
    FROM profiles p LEFT JOIN {_trim_outliers("avg_daily_amount")} a ON a.holder_id = p.holder_id
    LEFT JOIN {_trim_outliers("avg_daily_count")} c ON c.holder_id = p.holder_id
    WINDOW peers AS (PARTITION BY p.qual_segment))
SELECT holder_id, qual_segment, {m.quant_segment_expr("amount_cutoff", "count_cutoff")} AS quant_segment,
       amount_cutoff, count_cutoff, amount_trimmed, count_trimmed
FROM marked"""
