-- Per text snapshot and edition: pages, hits, unreliable share, and its change since the snapshot before.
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
per_month AS (
    SELECT p.snapshot, p.wiki_db, count(DISTINCT p.page_id) AS pages FROM pages p GROUP BY p.snapshot, p.wiki_db
),
hit_month AS (
    SELECT snapshot, wiki_db, count(DISTINCT page_id) AS citing_pages, count(*) AS hits,
           count(*) FILTER (WHERE category <= 3) AS unreliable_hits
    FROM hits GROUP BY snapshot, wiki_db
),
months AS (
    SELECT snapshot, wiki_db, pages, coalesce(citing_pages, 0) AS citing_pages, coalesce(hits, 0) AS hits,
           coalesce(unreliable_hits, 0) AS unreliable_hits, unreliable_hits / hits AS unreliable_share
    FROM per_month LEFT JOIN hit_month USING (snapshot, wiki_db)
),
labels AS (
    SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS before FROM (SELECT DISTINCT snapshot FROM pages)
)
SELECT m.snapshot, m.wiki_db, m.pages, m.citing_pages, m.hits, m.unreliable_hits, m.unreliable_share,
       m.unreliable_share - b.unreliable_share AS share_change
FROM months m JOIN labels l ON l.snapshot = m.snapshot
LEFT JOIN months b ON b.snapshot = l.before AND b.wiki_db = m.wiki_db
