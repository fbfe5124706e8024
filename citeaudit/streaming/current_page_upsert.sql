-- Current row per page: the newest of the snapshot's base row and every revision event; deletes and moves out of namespace 0 remove the page.
WITH base AS (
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
)
SELECT wiki_db, page_id, page_title, revision_id, rev_timestamp, revision_text
FROM ranked WHERE rn = 1 AND change_type <> 'delete' AND page_namespace = 0
