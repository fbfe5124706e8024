-- Pages per edition and source that cite it in snapshots 2022-09 and 2022-12, and those that added or dropped it.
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
    SELECT DISTINCT * FROM text_snapshots WHERE page_namespace = 0
),
citations AS (
    SELECT snapshot, wiki_db, page_id,
           unnest(regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1)) AS body
    FROM pages WHERE revision_text IS NOT NULL
),
hits AS (
    SELECT c.snapshot, c.wiki_db, c.page_id, k.source_id, k.category
    FROM citations c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
),
cited AS (
    SELECT wiki_db, page_id, source_id, category, bool_or(snapshot = '2022-09') AS before, bool_or(snapshot = '2022-12') AS after
    FROM hits WHERE snapshot IN ('2022-09', '2022-12') GROUP BY ALL
)
SELECT wiki_db, source_id, category, count(*) FILTER (WHERE before) AS pages_old, count(*) FILTER (WHERE after) AS pages_new,
       count(*) FILTER (WHERE after AND NOT before) AS added, count(*) FILTER (WHERE before AND NOT after) AS dropped
FROM cited GROUP BY wiki_db, source_id, category
