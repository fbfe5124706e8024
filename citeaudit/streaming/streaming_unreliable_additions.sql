-- Revisions adding a deprecated or blacklisted source absent from their parent revision, by brute force.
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
events AS (SELECT DISTINCT * FROM revisions WHERE page_namespace = 0),
texts AS (
    SELECT wiki_db, page_id, revision_id, revision_text FROM events
    UNION ALL
    SELECT wiki_db, page_id, revision_id, revision_text FROM articles
),
cites AS (
    SELECT DISTINCT t.wiki_db, t.page_id, t.revision_id, k.source_id, k.category
    FROM (SELECT wiki_db, page_id, revision_id,
                 unnest(regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1)) AS body
          FROM texts WHERE revision_text IS NOT NULL) t
    JOIN lookup k
      ON k.category <= 2 AND (contains(lower(t.body), '.' || lower(k.source))
      OR contains(lower(t.body), '/' || lower(k.source))
      OR contains(lower(t.body), '=' || lower(k.source)))
),
parents AS (
    SELECT wiki_db, page_id, revision_id, bool_or(revision_text IS NOT NULL) AS has_text
    FROM texts GROUP BY ALL
)
SELECT e.event_id, e.wiki_db, e.page_id, e.revision_id, e.rev_timestamp, c.source_id, c.category
FROM events e
JOIN cites c ON c.wiki_db = e.wiki_db AND c.page_id = e.page_id AND c.revision_id = e.revision_id
LEFT JOIN parents p ON p.wiki_db = e.wiki_db AND p.page_id = e.page_id AND p.revision_id = e.parent_revision_id
WHERE e.revision_text IS NOT NULL
  AND (e.parent_revision_id IS NULL OR p.has_text)
  AND NOT EXISTS (
      SELECT 1 FROM cites pc
      WHERE e.parent_revision_id IS NOT NULL AND pc.wiki_db = e.wiki_db AND pc.page_id = e.page_id
        AND pc.revision_id = e.parent_revision_id AND pc.source_id = c.source_id)
