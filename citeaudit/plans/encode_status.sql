-- Rating code of every row of catalog export 101.
SELECT list_id, row_pos, source, status,
       CASE status WHEN 'Blacklisted' THEN 1 WHEN 'Deprecated' THEN 2
                   WHEN 'Generally unreliable' THEN 3 WHEN 'No consensus' THEN 4
                   WHEN 'Generally reliable' THEN 5 END AS category
FROM rating_rows WHERE list_id = 101
