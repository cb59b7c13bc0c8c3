SELECT date_trunc('hour', ts) AS hour_start, coalesce(version_tag, 'none') AS version_tag, count(*) AS requests,
       count(*) FILTER (status >= 500) AS errors, errors / requests AS error_rate,
       coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM (SELECT DISTINCT * FROM http_requests)
GROUP BY 1, 2
