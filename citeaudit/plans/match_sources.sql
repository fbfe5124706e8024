-- Every citation of the snapshot's articles with each rated source it names, by brute force.
WITH cat_rows AS (
    SELECT row_pos, source,
           CASE status WHEN 'Blacklisted' THEN 1 WHEN 'Deprecated' THEN 2
                       WHEN 'Generally unreliable' THEN 3 WHEN 'No consensus' THEN 4
                       WHEN 'Generally reliable' THEN 5 END AS category
    FROM rating_rows WHERE list_id = 101
),
lookup AS (
    SELECT source, CAST(max(row_pos) AS INTEGER) AS source_id,
           CAST(arg_max(category, row_pos) AS INTEGER) AS category, CAST(min(row_pos) AS INTEGER) AS first_pos
    FROM cat_rows GROUP BY source
),
rows AS (
    SELECT row_number() OVER () AS rid, wiki_db, page_id, revision_id, page_title, revision_text
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0
),
cits AS (
    SELECT rid, CAST(unnest(generate_series(0, len(b) - 1)) AS INTEGER) AS ref_pos, unnest(b) AS body
    FROM (SELECT rid, regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1) AS b
          FROM rows WHERE revision_text IS NOT NULL)
    WHERE len(b) > 0
),
hits AS (
    SELECT c.rid, c.ref_pos, k.source_id, k.category, k.first_pos
    FROM cits c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
)
SELECT r.wiki_db, r.page_id, r.revision_id, h.ref_pos, h.source_id, h.category, h.first_pos
FROM hits h JOIN rows r USING (rid)
