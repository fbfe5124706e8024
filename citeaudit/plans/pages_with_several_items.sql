-- Pages linked to two or more entities in the link snapshot.
WITH items AS (
    SELECT DISTINCT item_id, wiki_db, page_id, page_title FROM item_links
    WHERE snapshot = '2023-05-01' AND page_namespace = 0 AND suffix(wiki_db, 'wiki')
)
SELECT wiki_db, page_id, list(DISTINCT item_id ORDER BY item_id) AS items,
       coalesce(list(DISTINCT page_title ORDER BY page_title) FILTER (WHERE page_title IS NOT NULL), []) AS titles
FROM items GROUP BY wiki_db, page_id
HAVING count(DISTINCT item_id) >= 2
