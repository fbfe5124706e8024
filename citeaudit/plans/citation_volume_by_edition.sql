-- Pages, citations, citing pages and rated hits per edition; repeated rows count.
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
    SELECT row_number() OVER () AS row_id, wiki_db, revision_text,
           regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1) AS b
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0
),
citations AS (
    SELECT row_id, unnest(b) AS body FROM pages WHERE len(b) > 0
),
hits AS (
    SELECT c.row_id, count(*) AS n
    FROM citations c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
    GROUP BY c.row_id
)
SELECT p.wiki_db, count(*) AS pages, count(*) FILTER (WHERE p.revision_text IS NULL) AS null_text_pages,
       coalesce(sum(len(p.b)), 0) AS citations, count(*) FILTER (WHERE len(p.b) > 0) AS citing_pages,
       coalesce(sum(h.n), 0) AS hits, count(h.n) AS hit_pages,
       CASE WHEN coalesce(sum(len(p.b)), 0) > 0 THEN coalesce(sum(h.n), 0) / sum(len(p.b)) END AS hits_per_citation
FROM pages p LEFT JOIN hits h USING (row_id)
GROUP BY p.wiki_db
