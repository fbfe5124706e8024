-- Hosts holding at least 0.5% of all (citation, host) pairs, with exact counts.
WITH cits AS (
    SELECT unnest(regexp_extract_all(revision_text, '(?s)<ref[^/>]*>(.*?)</ref', 1)) AS body
    FROM articles WHERE snapshot = '2023-02' AND page_namespace = 0 AND revision_text IS NOT NULL
),
numbered AS (
    SELECT row_number() OVER () AS cid, body FROM cits
),
hosts AS (
    SELECT DISTINCT cid,
           regexp_replace(unnest(regexp_extract_all(lower(body), '//([a-z0-9.-]+)', 1)), '^www\.', '') AS host
    FROM numbered
),
counts AS (
    SELECT host, count(*) AS c FROM hosts WHERE contains(host, '.') GROUP BY host
)
SELECT host, c AS citations_est, c / (SELECT sum(c) FROM counts) AS share_est
FROM counts WHERE c >= 0.005 * (SELECT sum(c) FROM counts)
