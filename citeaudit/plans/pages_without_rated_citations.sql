-- Article revisions with citations, none naming a rated source (distinct rows once).
WITH cat_rows AS (
    SELECT row_pos, source,
           CASE status WHEN 'Blacklisted' THEN 1 WHEN 'Deprecated' THEN 2
                       WHEN 'Generally unreliable' THEN 3 WHEN 'No consensus' THEN 4
                       WHEN 'Generally reliable' THEN 5 END AS category
    FROM rating_rows WHERE list_id = 101
),
lookup AS (
    SELECT source, CAST(max(row_pos) AS INTEGER) AS source_id,
           CAST(arg_max(category, row_pos) AS INTEGER) AS category
    FROM cat_rows GROUP BY source
),
pages AS (
    SELECT DISTINCT wiki_db, page_id, revision_id, revision_text
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0
),
bodies AS (
    SELECT wiki_db, page_id, revision_id, revision_text,
           regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1) AS b
    FROM pages
),
citations AS (
    SELECT wiki_db, page_id, revision_id, revision_text,
           unnest(generate_series(0, len(b) - 1)) AS ref_pos, unnest(b) AS body
    FROM bodies WHERE len(b) > 0
),
hits AS (
    SELECT c.wiki_db, c.page_id, c.revision_id, c.revision_text, c.ref_pos, k.source_id, k.category
    FROM citations c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
)
SELECT b.wiki_db, b.page_id, b.revision_id, sum(len(b.b)) AS citations
FROM bodies b
WHERE len(b.b) > 0
  AND NOT EXISTS (SELECT 1 FROM hits h WHERE h.wiki_db = b.wiki_db AND h.page_id = b.page_id
                                          AND h.revision_id = b.revision_id)
GROUP BY b.wiki_db, b.page_id, b.revision_id
