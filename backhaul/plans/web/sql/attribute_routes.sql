SELECT request_id, url_path,
       CASE WHEN url_path = '/health' THEN 1
            WHEN starts_with(url_path, '/api/analysis/') THEN 4
            WHEN starts_with(url_path, '/docu') THEN 3
            WHEN starts_with(url_path, '/doc') THEN 2
            WHEN regexp_matches(url_path, '\.(manifest|appcache|html?|xml|json)$', 'i') THEN 5
            WHEN regexp_matches(url_path, '\.(css|js)$', 'i') THEN 6
            WHEN regexp_matches(url_path, '^.+\..+$') THEN 7
            WHEN starts_with(url_path, '/static/') THEN 9
            WHEN starts_with(url_path, '/') THEN 8 END AS rule_id
FROM (SELECT DISTINCT request_id, split_part(url, '?', 1) AS url_path FROM http_requests)
