-- Repeats, stale snapshots, other namespaces, null titles and ambiguous pages per edition of the links.
WITH cur AS (
    SELECT * FROM item_links WHERE snapshot = '2023-05-01' AND page_namespace = 0
),
per_page AS (
    SELECT wiki_db, page_id, count(DISTINCT page_title) AS t, count(DISTINCT item_id) AS i FROM cur GROUP BY ALL
),
amb AS (
    SELECT wiki_db, count(*) FILTER (WHERE t >= 2) AS multi_title_pages, count(*) FILTER (WHERE i >= 2) AS multi_item_pages
    FROM per_page GROUP BY wiki_db
),
arts AS (
    SELECT DISTINCT wiki_db, page_id FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0
),
unl AS (
    SELECT a.wiki_db, count(*) AS unlinked_articles FROM arts a
    WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.wiki_db = a.wiki_db AND c.page_id = a.page_id)
    GROUP BY a.wiki_db
),
base AS (
    SELECT wiki_db, count(*) AS rows,
           count(*) FILTER (WHERE snapshot <> '2023-05-01') AS other_snapshot_rows,
           count(*) FILTER (WHERE page_namespace <> 0) AS other_namespace_rows,
           count(*) FILTER (WHERE page_title IS NULL) AS null_titles
    FROM item_links GROUP BY wiki_db
),
dist AS (
    SELECT wiki_db, count(*) AS n FROM (SELECT DISTINCT * FROM item_links) GROUP BY wiki_db
)
SELECT b.wiki_db, b.rows, b.rows - d.n AS repeated_rows, b.other_snapshot_rows, b.other_namespace_rows,
       b.null_titles, coalesce(a.multi_title_pages, 0) AS multi_title_pages,
       coalesce(a.multi_item_pages, 0) AS multi_item_pages, coalesce(u.unlinked_articles, 0) AS unlinked_articles
FROM base b JOIN dist d USING (wiki_db) LEFT JOIN amb a USING (wiki_db) LEFT JOIN unl u USING (wiki_db)
