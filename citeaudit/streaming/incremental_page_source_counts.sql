-- Page-source counts over the current pages (snapshot merged with the revision stream), by brute force.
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
base AS (
    SELECT wiki_db, page_id, arg_max(page_title, revision_id) AS page_title, max(revision_id) AS revision_id,
           arg_max(revision_timestamp, revision_id) AS rev_timestamp,
           arg_max(revision_text, revision_id) AS revision_text, 'base' AS change_type,
           0 AS page_namespace
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0
    GROUP BY wiki_db, page_id
),
events AS (
    SELECT DISTINCT wiki_db, page_id, page_title, revision_id, rev_timestamp, revision_text, change_type, page_namespace
    FROM revisions
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY wiki_db, page_id ORDER BY rev_timestamp DESC, revision_id DESC) AS rn
    FROM (SELECT * FROM base UNION ALL SELECT * FROM events)
),
pages AS (
    SELECT wiki_db, page_id, revision_id, revision_text FROM ranked WHERE rn = 1 AND change_type <> 'delete' AND page_namespace = 0
),
citations AS (
    SELECT wiki_db, page_id, revision_id,
           unnest(regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1)) AS body
    FROM pages WHERE revision_text IS NOT NULL
),
hits AS (
    SELECT c.wiki_db, c.page_id, c.revision_id, k.source_id, k.category
    FROM citations c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
),
links AS (
    SELECT DISTINCT item_id, wiki_db, page_id, page_title
    FROM item_links
    WHERE snapshot = '2023-05-01' AND page_namespace = 0 AND wiki_db LIKE '%wiki'
)
SELECT h.wiki_db, h.page_id, h.revision_id, l.item_id, h.source_id, h.category, count(*) AS count
FROM hits h JOIN links l ON h.wiki_db = l.wiki_db AND h.page_id = l.page_id
GROUP BY h.wiki_db, h.page_id, h.revision_id, l.item_id, h.source_id, h.category
