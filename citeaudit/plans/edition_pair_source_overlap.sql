-- Shared and combined rated sources of every pair of editions.
-- f: the page-source counts, computed by brute force.
WITH f AS (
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
    )
    SELECT h.wiki_db, h.page_id, h.revision_id, l.item_id, h.source_id, h.category, count(*) AS count
    FROM hits h JOIN links l ON h.wiki_db = l.wiki_db AND h.page_id = l.page_id
    GROUP BY h.wiki_db, h.page_id, h.revision_id, l.item_id, h.source_id, h.category
),
sets AS (
    SELECT wiki_db, list(DISTINCT source_id) AS s,
           coalesce(list(DISTINCT source_id) FILTER (WHERE category <= 3), []) AS u
    FROM f GROUP BY wiki_db
)
SELECT a.wiki_db AS edition_a, b.wiki_db AS edition_b,
       len(list_intersect(a.s, b.s)) AS shared,
       len(list_distinct(list_concat(a.s, b.s))) AS either,
       len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) AS jaccard,
       len(list_intersect(a.u, b.u)) AS shared_unreliable
FROM sets a JOIN sets b ON a.wiki_db < b.wiki_db
