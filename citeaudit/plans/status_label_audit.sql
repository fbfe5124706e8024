-- Catalog export rows whose status or source would stop a run.
SELECT list_id, row_pos, status, source,
       CASE WHEN status IS NULL THEN 'null_status'
            WHEN status NOT IN ('Generally reliable', 'No consensus', 'Generally unreliable',
                                'Deprecated', 'Blacklisted') THEN 'unknown_status'
            ELSE 'missing_source' END AS problem,
       CASE lower(trim(status))
            WHEN 'generally reliable' THEN 'Generally reliable' WHEN 'no consensus' THEN 'No consensus'
            WHEN 'generally unreliable' THEN 'Generally unreliable' WHEN 'deprecated' THEN 'Deprecated'
            WHEN 'blacklisted' THEN 'Blacklisted' END AS near_label
FROM rating_rows
WHERE status IS NULL
   OR status NOT IN ('Generally reliable', 'No consensus', 'Generally unreliable', 'Deprecated', 'Blacklisted')
   OR source IS NULL OR source = ''
