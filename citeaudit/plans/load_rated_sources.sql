-- Lookup of catalog export 101: id and category from the last row of each exact source.
WITH coded AS (
    SELECT list_id, row_pos, source,
           CASE status WHEN 'Blacklisted' THEN 1 WHEN 'Deprecated' THEN 2
                       WHEN 'Generally unreliable' THEN 3 WHEN 'No consensus' THEN 4
                       WHEN 'Generally reliable' THEN 5 END AS category
    FROM rating_rows WHERE list_id = 101
)
SELECT list_id, source, CAST(max(row_pos) AS INTEGER) AS source_id,
       CAST(arg_max(category, row_pos) AS INTEGER) AS category,
       CAST(min(row_pos) AS INTEGER) AS first_pos
FROM coded GROUP BY list_id, source
