SELECT split_part(url, '?', 1) AS url_path, count(DISTINCT request_id) AS hits
FROM http_requests
GROUP BY ALL
