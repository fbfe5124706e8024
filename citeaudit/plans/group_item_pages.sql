-- Each entity's linked pages as aligned lists, ordered by edition, page and title (nulls first).
SELECT item_id,
       list(wiki_db ORDER BY wiki_db NULLS FIRST, page_id NULLS FIRST, page_title NULLS FIRST) AS wiki_dbs,
       list(page_id ORDER BY wiki_db NULLS FIRST, page_id NULLS FIRST, page_title NULLS FIRST) AS page_ids,
       list(page_title ORDER BY wiki_db NULLS FIRST, page_id NULLS FIRST, page_title NULLS FIRST) AS page_titles
FROM item_links
WHERE snapshot = '2023-05-01' AND page_namespace = 0 AND suffix(wiki_db, 'wiki')
GROUP BY item_id
