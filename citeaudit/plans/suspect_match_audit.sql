-- Hits per source, and those for which no host in the citation is the source's own or below it.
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
citations AS (
    SELECT unnest(regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1)) AS body
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0 AND revision_text IS NOT NULL
),
hits AS (
    SELECT k.source_id, k.source, k.category, regexp_replace(split_part(lower(k.source), '/', 1), '^www\.', '') AS own,
           list_transform(regexp_extract_all(lower(c.body), '//([a-z0-9.-]+)', 1),
                          lambda h: regexp_replace(h, '^www\.', '')) AS hosts
    FROM citations c JOIN lookup k
      ON contains(lower(c.body), '.' || lower(k.source))
      OR contains(lower(c.body), '/' || lower(k.source))
      OR contains(lower(c.body), '=' || lower(k.source))
),
checked AS (
    SELECT *, len(list_filter(hosts, lambda h: contains(h, '.') AND (h = own OR suffix(h, '.' || own)))) = 0 AS suspect
    FROM hits
)
SELECT source_id, source, category, count(*) AS hits, count(*) FILTER (WHERE suspect) AS suspect_hits,
       count(*) FILTER (WHERE suspect) / count(*) AS suspect_share
FROM checked GROUP BY source_id, source, category
