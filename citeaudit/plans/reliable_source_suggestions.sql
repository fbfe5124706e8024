-- Category 5 sources that other editions cite on the entity of a page citing sources of category 1 or 2.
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
    SELECT wiki_db, page_id, revision_id, revision_text
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0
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
),
f AS (
SELECT h.wiki_db, h.page_id, h.revision_id, l.item_id, h.source_id, h.category, count(*) AS count
FROM hits h JOIN links l ON h.wiki_db = l.wiki_db AND h.page_id = l.page_id
GROUP BY h.wiki_db, h.page_id, h.revision_id, l.item_id, h.source_id, h.category
),
needy AS (
    SELECT item_id, wiki_db, page_id, count(DISTINCT source_id) AS distrusted_sources
    FROM f WHERE category <= 2 GROUP BY item_id, wiki_db, page_id
),
offers AS (
    SELECT n.item_id, n.wiki_db, n.page_id, n.distrusted_sources, o.source_id, count(DISTINCT o.wiki_db) AS editions
    FROM needy n JOIN f o ON o.item_id = n.item_id AND o.wiki_db <> n.wiki_db AND o.category = 5
    WHERE NOT EXISTS (SELECT 1 FROM f x WHERE x.item_id = n.item_id AND x.wiki_db = n.wiki_db
                      AND x.page_id = n.page_id AND x.source_id = o.source_id)
    GROUP BY ALL
)
SELECT o.item_id, o.wiki_db, o.page_id, o.source_id, k.source, o.editions, o.distrusted_sources,
       CAST(row_number() OVER (PARTITION BY o.item_id, o.wiki_db, o.page_id
                               ORDER BY o.editions DESC, o.source_id) AS INTEGER) AS rank
FROM offers o JOIN lookup k ON k.source_id = o.source_id
