-- Unreliable share of each edition less the English one, over the entities with rated citations in both.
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
pages AS (
    SELECT wiki_db, page_id, revision_id, revision_text
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0
),
citations AS (
    SELECT wiki_db, page_id, revision_id,
           unnest(regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1)) AS body
    FROM pages WHERE revision_text IS NOT NULL
),
hits AS (
    SELECT c.wiki_db, c.page_id, c.revision_id, k.source_id, k.category
    FROM citations c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
),
links AS (
    SELECT DISTINCT item_id, wiki_db, page_id, page_title
    FROM item_links
    WHERE snapshot = '2023-05-01' AND page_namespace = 0 AND wiki_db LIKE '%wiki'
),
f AS (
SELECT h.wiki_db, h.page_id, h.revision_id, l.item_id, h.source_id, h.category, count(*) AS count
FROM hits h JOIN links l ON h.wiki_db = l.wiki_db AND h.page_id = l.page_id
GROUP BY h.wiki_db, h.page_id, h.revision_id, l.item_id, h.source_id, h.category
),
shares AS (
    SELECT item_id, wiki_db, sum(CASE WHEN category <= 3 THEN count ELSE 0 END) / sum(count) AS share
    FROM f GROUP BY item_id, wiki_db
),
gaps AS (
    SELECT a.wiki_db, CASE WHEN abs(a.share - e.share) <= 1e-12 THEN 0 ELSE a.share - e.share END AS gap
    FROM shares a JOIN shares e ON e.item_id = a.item_id AND e.wiki_db = 'enwiki' AND a.wiki_db <> 'enwiki'
)
SELECT wiki_db, count(*) AS items, avg(gap) AS mean_gap,
       CASE WHEN count(*) > 1 THEN stddev_samp(gap) / sqrt(count(*)) END AS std_error,
       count(*) FILTER (WHERE gap > 0) AS worse_items, count(*) FILTER (WHERE gap < 0) AS better_items
FROM gaps GROUP BY wiki_db
