-- First citation of a non-authoritative source in each distinct article row.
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
SELECT h.wiki_db, h.page_id, h.revision_id, CAST(fp.first_pos AS INTEGER) AS first_pos,
       CAST(len(bd.b) AS BIGINT) AS citations, fp.first_pos / len(bd.b) AS relative_pos,
       min(h.category) AS worst_category
FROM (SELECT wiki_db, page_id, revision_id, revision_text, min(ref_pos) AS first_pos
      FROM hits WHERE category <= 3 GROUP BY ALL) fp
JOIN hits h USING (wiki_db, page_id, revision_id, revision_text)
JOIN bodies bd USING (wiki_db, page_id, revision_id, revision_text)
WHERE h.ref_pos = fp.first_pos
GROUP BY h.wiki_db, h.page_id, h.revision_id, fp.first_pos, len(bd.b)
