-- Grouping links per entity and flattening them back gives the scanned links unchanged.
SELECT item_id, wiki_db, page_id, page_title
FROM item_links
WHERE snapshot = '2023-05-01' AND page_namespace = 0 AND suffix(wiki_db, 'wiki')
