-- The words of each document that lie in a window of 13 words of a benchmark item, or in a whole shorter item.
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS content
    FROM worded JOIN widths ON item_id IS NULL OR width = least(len(words), 13)
), hits AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows b USING (content)
    WHERE d.item_id IS NULL AND b.item_id IS NOT NULL
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
GROUP BY doc_id
