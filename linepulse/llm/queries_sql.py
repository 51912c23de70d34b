"""DuckDB reference queries for the corpus jobs expressible in SQL, without their prefilters or sketches."""

EXACT_DEDUP = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)"""

SUBSTRING_DEDUP = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id NULLS LAST) AS serial,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        AS run
    FROM words
), repeats AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY run ORDER BY serial, place) > 1 AS seen
    FROM windows
), judged AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY serial ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (serial)
GROUP BY serial, doc_id"""
