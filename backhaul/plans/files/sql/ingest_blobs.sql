SELECT file_id, string_split(file_path, '/')[-1] AS file_name,
       CASE WHEN file_name ILIKE '%.png' THEN 'image/png' WHEN file_name ILIKE '%.css' THEN 'text/css'
            WHEN file_name ILIKE '%.js' THEN 'application/javascript' WHEN file_name ILIKE '%.txt' THEN 'text/plain'
            ELSE 'application/octet-stream' END AS mime_type,
       octet_length(content) AS size_bytes,
       CASE WHEN mime_type = 'image/png' THEN 'data:image/png;base64,' || base64(content) END AS data_uri
FROM stored_files
WHERE content IS NOT NULL
