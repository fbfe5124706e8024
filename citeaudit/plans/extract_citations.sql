-- Every citation body of every article of the snapshot, numbered in text order.
WITH bodies AS (
    SELECT wiki_db, page_id, revision_id,
           regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1) AS b
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0 AND revision_text IS NOT NULL
)
SELECT wiki_db, page_id, revision_id,
       CAST(unnest(generate_series(0, len(b) - 1)) AS INTEGER) AS ref_pos, unnest(b) AS body
FROM bodies WHERE len(b) > 0
