-- For entities whose English page cites a non-authoritative source: editions linked and citing it.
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
items AS (
    SELECT DISTINCT item_id, wiki_db, page_id, page_title FROM item_links
    WHERE snapshot = '2023-05-01' AND page_namespace = 0 AND suffix(wiki_db, 'wiki')
),
texts AS (
    SELECT DISTINCT wiki_db, page_id FROM articles
    WHERE snapshot = '2023-02' AND page_namespace = 0 AND revision_text IS NOT NULL
),
linked AS (
    SELECT DISTINCT i.item_id, i.wiki_db FROM items i JOIN texts t USING (wiki_db, page_id)
),
pairs AS (
    SELECT DISTINCT item_id, source_id, category FROM f WHERE wiki_db = 'enwiki' AND category <= 3
)
SELECT item_id, source_id, category, linked_editions, citing_editions,
       CASE WHEN linked_editions > 0 THEN citing_editions / linked_editions END AS persistence
FROM (
    SELECT p.item_id, p.source_id, p.category,
           (SELECT count(DISTINCT l.wiki_db) FROM linked l
            WHERE l.item_id = p.item_id AND l.wiki_db <> 'enwiki') AS linked_editions,
           (SELECT count(DISTINCT x.wiki_db) FROM f x
            WHERE x.item_id = p.item_id AND x.source_id = p.source_id AND x.wiki_db <> 'enwiki') AS citing_editions
    FROM pairs p
)
