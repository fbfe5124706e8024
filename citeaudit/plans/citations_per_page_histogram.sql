-- Citations per distinct article row, bucketed per edition.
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
SELECT wiki_db, bucket, bucket_order, count(*) AS pages,
       count(*) / sum(count(*)) OVER (PARTITION BY wiki_db) AS share
FROM (
    SELECT wiki_db, len(b) AS n,
           CASE WHEN len(b) >= 50 THEN '50+' WHEN len(b) >= 20 THEN '20-49' WHEN len(b) >= 10 THEN '10-19'
                WHEN len(b) >= 5 THEN '5-9' WHEN len(b) >= 2 THEN '2-4' WHEN len(b) = 1 THEN '1' ELSE '0' END AS bucket,
           CAST(CASE WHEN len(b) >= 50 THEN 6 WHEN len(b) >= 20 THEN 5 WHEN len(b) >= 10 THEN 4
                WHEN len(b) >= 5 THEN 3 WHEN len(b) >= 2 THEN 2 WHEN len(b) = 1 THEN 1 ELSE 0 END AS INTEGER) AS bucket_order
    FROM bodies WHERE revision_text IS NOT NULL
)
GROUP BY wiki_db, bucket, bucket_order
