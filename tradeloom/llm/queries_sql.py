"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT = _LOWER.format("coalesce(text, '')")
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM doc_windows JOIN item_windows USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit_count, count(DISTINCT item_id) AS item_count,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_list
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_count, 0) AS n_hit, coalesce(item_count, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

SHARED_LINES = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
), keyed AS (
    SELECT *, {_LOWER.format(_STRIPPED_LINE)} AS line_key FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
