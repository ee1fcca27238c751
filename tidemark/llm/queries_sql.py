"""DuckDB reference SQL for the corpus query columns that do not depend on a trained model or on sampling."""

import string

_LOWER_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _split_words_cte(text_expr: str) -> str:
    """Build a CTE that splits each document into words and adds a row number, since ids may not be unique."""
    return rf"""split AS MATERIALIZED (
    SELECT row_number() OVER () AS n, *, regexp_extract_all({text_expr}, '[^\x20\x09-\x0D]+') AS words FROM documents
)"""


_WINDOWS_CTE = """spelled AS (SELECT n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT n, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM spelled WINDOW in_text AS (PARTITION BY n ORDER BY place) QUALIFY three IS NOT NULL
)"""

UNIGRAM_SCORES_SQL = f"""
WITH {_split_words_cte(_LOWER_TEXT_SQL)},
folds AS (
    -- DuckDB has no CRC-32, so it is computed bit by bit with the reflected polynomial.
    SELECT *, coalesce(xor(list_reduce(
        list_prepend(4294967295, flatten(list_transform(
            string_split(CAST(doc_id AS VARCHAR), ''), lambda c: list_transform(range(8), lambda k: ascii(c) >> k & 1)
        ))),
        lambda crc, next_bit: xor(crc >> 1, 3988292384 * xor(crc & 1, next_bit))
    ), 4294967295) % 5 = 1, false) AS held_out
    FROM split
),
tokens AS (SELECT n, doc_id, held_out, unnest(list_append(words, '')) AS token FROM folds),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY n, doc_id, held_out, train_tokens
"""

BASE_RULE_COUNTS_SQL = rf"""
WITH {_split_words_cte("coalesce(text, '')")},
{_WINDOWS_CTE},
repeated AS (SELECT n, place FROM windows QUALIFY count(*) OVER (PARTITION BY n, three) > 1),
covered AS (SELECT n, count(DISTINCT place + k) AS repeats FROM repeated, range(3) AS steps(k) GROUP BY n),
lined AS (
    SELECT *, list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
        AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (n)
"""

# Water-filling: sources hit their caps in order of cap / weight, and the level is the maximum over all such prefixes.
SOURCE_TARGETS_SQL = f"""
WITH {_split_words_cte("coalesce(text, '')")},
sources AS (
    SELECT source, CAST(sum(len(words)) AS BIGINT) AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM split GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER clamped, 0))
         / (sum(weight) OVER () - coalesce(sum(weight) OVER clamped, 0)) AS level
    FROM sources
    WINDOW clamped AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, len(words) AS size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM split JOIN sources ON split.source IS NOT DISTINCT FROM sources.source
"""

EQUAL_TEXT_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

SHINGLE_LINKS_SQL = f"""
WITH {_split_words_cte(_LOWER_TEXT_SQL)},
{_WINDOWS_CTE},
shingles AS MATERIALIZED (
    SELECT n, three FROM windows UNION SELECT n, array_to_string(words, ' ') FROM split WHERE len(words) IN (1, 2)
),
sizes AS (SELECT n, count(*) AS size FROM shingles GROUP BY n),
pairs AS (
    SELECT a.n, b.n AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.three = b.three AND a.n <> b.n GROUP BY ALL
),
links AS (
    SELECT pairs.n, count(*) AS n_links
    FROM pairs JOIN sizes a ON a.n = pairs.n JOIN sizes b ON b.n = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared) GROUP BY ALL
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(n_links, 0) AS n_links
FROM split LEFT JOIN sizes USING (n) LEFT JOIN links USING (n)
"""

_TERMS_SQL = rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

BM25_RANKING_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS n, doc_id, {_TERMS_SQL} AS terms FROM documents),
corpus AS (SELECT count(*) FILTER (len(terms) > 0) AS n_docs, sum(len(terms)) AS n_terms FROM docs),
held AS (
    SELECT n, doc_id, length, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT n, doc_id, len(terms) AS length, unnest(terms) AS term FROM docs) GROUP BY n, doc_id, length, term
),
impacts AS (
    SELECT n, doc_id, term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1))) AS BIGINT)
         * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * n_docs // n_terms))) AS impact
    FROM held, corpus
),
asked AS (SELECT item_id, text, unnest({_TERMS_SQL}) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)),
scores AS (
    SELECT item_id, text, doc_id, CAST(sum(impact) AS BIGINT) AS score
    FROM asked JOIN impacts USING (term) GROUP BY item_id, text, n, doc_id HAVING score > 0
)
SELECT item_id, CAST(row_number() OVER best_first AS INTEGER) AS rank, doc_id, score
FROM scores WINDOW best_first AS (PARTITION BY item_id, text ORDER BY score DESC, doc_id NULLS LAST) QUALIFY rank <= 20
"""

REPEATED_WINDOWS_SQL = f"""
WITH {_split_words_cte("coalesce(text, '')")},
spelled AS MATERIALIZED (SELECT n, doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT n, doc_id, place, string_agg(word, ' ') OVER ahead AS thirteen
    FROM spelled WINDOW ahead AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
firsts AS (SELECT *, min(doc_id) OVER (PARTITION BY thirteen) AS first_id FROM windows),
covered AS (
    SELECT DISTINCT n, place + k AS place FROM firsts, range(13) AS steps(k)
    WHERE first_id < doc_id OR first_id IS NOT NULL AND doc_id IS NULL
),
kept AS (
    SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM spelled ANTI JOIN covered USING (n, place) GROUP BY n
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (n)
"""
