-- Rated citations per page and source in snapshots 2023-01 and 2023-02 (distinct rows once).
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
    SELECT DISTINCT snapshot, wiki_db, page_id, revision_id, revision_text
    FROM articles WHERE snapshot IN ('2023-01', '2023-02') AND page_namespace = 0 AND revision_text IS NOT NULL
),
citations AS (
    SELECT snapshot, wiki_db, page_id, revision_id, revision_text,
           unnest(regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1)) AS body
    FROM pages
),
hits AS (
    SELECT c.snapshot, c.wiki_db, c.page_id, k.source_id
    FROM citations c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
)
SELECT wiki_db, page_id, source_id, old_hits, new_hits, new_hits - old_hits AS delta,
       CASE WHEN old_hits = 0 THEN 'new' WHEN new_hits = 0 THEN 'gone'
            WHEN new_hits <> old_hits THEN 'changed' ELSE 'same' END AS state
FROM (SELECT wiki_db, page_id, source_id,
             count(*) FILTER (WHERE snapshot = '2023-01') AS old_hits,
             count(*) FILTER (WHERE snapshot = '2023-02') AS new_hits
      FROM hits GROUP BY wiki_db, page_id, source_id)
