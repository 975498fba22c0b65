"""DuckDB SQL versions of selected corpus reports, comparing full texts and passages instead of hashes.

The queries assume that every document has a unique, non-null id.
"""

TEXTS_SQL = "SELECT doc_id, coalesce(text, '') AS text FROM documents"

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM ({TEXTS_SQL}) WINDOW copies AS (PARTITION BY text)
"""

REPEATED_PASSAGES_SQL = rf"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({TEXTS_SQL})),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS is_whole
    FROM numbered WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM passages),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM ({TEXTS_SQL})),
items AS (SELECT item_id::VARCHAR AS item_id, {_LOWERCASE_WORDS_SQL} AS words FROM benchmark),
item_starts AS (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items),
item_windows AS (SELECT item_id, words[place : place + 9] AS passage FROM item_starts WHERE len(words) > 0),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
),
passages AS (
    SELECT doc_id, place, words[1 : width] AS passage
    FROM ahead JOIN (SELECT DISTINCT len(passage) AS width FROM item_windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM passages JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
