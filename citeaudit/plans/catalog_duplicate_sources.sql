-- Sources occurring more than once in an export, with the deciding (last) row's status.
SELECT list_id, source, count(*) AS occurrences, min(row_pos) AS first_pos, max(row_pos) AS last_pos,
       list(status ORDER BY row_pos) AS statuses,
       arg_max(status, row_pos) AS winning_status,
       count(DISTINCT coalesce(status, chr(0) || 'null')) > 1 AS conflicting
FROM rating_rows
GROUP BY list_id, source
HAVING count(*) >= 2
