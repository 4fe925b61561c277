SELECT file_id, path, source_label FROM (
    SELECT file_id, path,
        CASE WHEN suffix(path, '.json') THEN 1 ELSE 2 END AS grp,
        CASE WHEN suffix(path, '.json') THEN 'json:' ELSE 'csv:' END || path AS source_label
    FROM landing_files
    WHERE size_bytes > 0 AND (suffix(path, '.json') OR suffix(path, '.csv'))
) ORDER BY grp, path, file_id LIMIT 1
