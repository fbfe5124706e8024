-- Rows, pages, null and empty texts and exact repeats per edition, snapshot and namespace.
WITH d AS (
    SELECT wiki_db, snapshot, page_namespace, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM articles) GROUP BY ALL
)
SELECT a.wiki_db, a.snapshot, a.page_namespace, count(*) AS rows, count(DISTINCT a.page_id) AS pages,
       count(*) FILTER (WHERE a.revision_text IS NULL) AS null_texts,
       count(*) FILTER (WHERE a.revision_text = '') AS empty_texts,
       count(*) - any_value(d.n_distinct) AS repeated_rows,
       CAST(max(length(a.revision_text)) AS INTEGER) AS max_text_chars
FROM articles a JOIN d USING (wiki_db, snapshot, page_namespace)
GROUP BY a.wiki_db, a.snapshot, a.page_namespace
