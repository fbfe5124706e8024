-- Sources deprecated or blacklisted in the English list that other editions cite.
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
names AS (
    SELECT source, CAST(max(row_pos) AS INTEGER) AS source_id FROM rating_rows WHERE list_id = 101 GROUP BY source
)
SELECT s.source_id, n.source, s.category, s.other_editions, s.other_pages, s.other_hits, s.en_hits,
       s.top_edition
FROM (
    SELECT source_id, any_value(category) AS category,
           count(DISTINCT wiki_db) FILTER (WHERE wiki_db <> 'enwiki') AS other_editions,
           count(DISTINCT (wiki_db, page_id)) FILTER (WHERE wiki_db <> 'enwiki') AS other_pages,
           coalesce(sum(count) FILTER (WHERE wiki_db <> 'enwiki'), 0) AS other_hits,
           coalesce(sum(count) FILTER (WHERE wiki_db = 'enwiki'), 0) AS en_hits,
           (SELECT e.wiki_db FROM (SELECT wiki_db, sum(count) AS h FROM f f2
                                   WHERE f2.source_id = f.source_id AND f2.category <= 2 AND f2.wiki_db <> 'enwiki'
                                   GROUP BY wiki_db) e
            ORDER BY e.h DESC, e.wiki_db LIMIT 1) AS top_edition
    FROM f WHERE category <= 2 GROUP BY source_id
) s LEFT JOIN names n USING (source_id)
WHERE s.other_editions > 0
