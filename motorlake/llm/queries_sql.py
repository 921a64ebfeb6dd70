"""DuckDB equivalents of the corpus queries that are fully expressible in SQL. N-grams are compared word for word."""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), passages AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), firsts AS (
    SELECT passage, min(doc_id) AS first_id FROM passages GROUP BY passage
), judged AS (
    SELECT row_id, place, word, bool_or(coalesce(first_id < doc_id, first_id IS NOT NULL)) OVER behind AS removed
    FROM passages LEFT JOIN firsts USING (passage)
    WINDOW behind AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM judged WHERE NOT removed GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_id)
"""

_NORMALISED_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_NORMALISED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS} AS words FROM benchmark
), item_windows AS (
    SELECT DISTINCT item_id, words[place : place + 12] AS passage
    FROM items, generate_series(1, greatest(len(words) - 12, 1)) AS places(place)
    WHERE len(words) > 0
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), text_windows AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), hit_words AS (
    SELECT row_id, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM text_windows JOIN item_windows ON word = passage[1] AND ahead[: len(passage)] = passage
), hits AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
"""
