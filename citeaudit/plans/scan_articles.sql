-- Article rows of text snapshot 2023-02 in namespace 0, every edition, repeats kept.
SELECT wiki_db, page_id, revision_id, revision_text
FROM articles
WHERE snapshot = '2023-02' AND page_namespace = 0
