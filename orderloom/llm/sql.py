"""Reference DuckDB SQL for three of the queries. Tests use it for expected results; it is not meant to scale."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
referring AS (
    SELECT *,
           CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
               AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

SUBSTRING_DEDUP = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
passages AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM passages)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_DECONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
starts AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts),
item_windows AS (
    SELECT CAST(id AS VARCHAR) AS item_id, words[place:place + 9] AS passage
    FROM starts
    WHERE is_item AND place <= greatest(len(words) - 9, 1)
),
hits AS (
    SELECT id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM item_windows)) AS size FROM starts)
    JOIN item_windows ON passage = words[place:place + size - 1] AND len(passage) = size
    WHERE NOT is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT * FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id
"""
