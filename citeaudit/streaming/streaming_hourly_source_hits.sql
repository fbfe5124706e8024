-- Rated-source hits per UTC hour of edit time, events over a day late excluded, by brute force.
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
events AS (
    SELECT DISTINCT * FROM revisions
    WHERE (epoch_us(received_at) - epoch_us(rev_timestamp)) // 1000000 <= 86400
),
citations AS (
    SELECT event_id, wiki_db, revision_id, rev_timestamp,
           unnest(regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1)) AS body
    FROM events WHERE revision_text IS NOT NULL
),
hits AS (
    SELECT c.wiki_db, c.revision_id, k.source_id, k.category,
           to_timestamp((epoch_us(c.rev_timestamp) // 3600000000) * 3600) AS window_start
    FROM citations c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, source_id, category,
       count(*) AS hits, count(DISTINCT (wiki_db, revision_id)) AS revisions
FROM hits GROUP BY window_start, source_id, category
