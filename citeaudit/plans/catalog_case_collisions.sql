-- Export sources that differ only in letter case.
SELECT list_id, lower(source) AS folded, list(DISTINCT source ORDER BY source) AS spellings
FROM rating_rows
WHERE source IS NOT NULL
GROUP BY list_id, lower(source)
HAVING count(DISTINCT source) >= 2
