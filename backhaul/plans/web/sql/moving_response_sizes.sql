SELECT request_id, url_path, bytes_sent,
       lag(bytes_sent, 25, -1) OVER sequence AS earlier_bytes,
       lead(bytes_sent, 25, -1) OVER sequence AS later_bytes,
       first_value(bytes_sent) OVER frame AS first_bytes,
       last_value(bytes_sent) OVER frame AS last_bytes,
       count(bytes_sent) OVER frame AS moving_count,
       (sum(bytes_sent) OVER frame)::DECIMAL(38, 0) AS moving_total,
       min(bytes_sent) OVER frame AS moving_min,
       max(bytes_sent) OVER frame AS moving_max,
       avg(bytes_sent) OVER frame AS moving_avg
FROM (SELECT DISTINCT request_id, ts, split_part(url, '?', 1) AS url_path, bytes_sent FROM http_requests)
WINDOW sequence AS (PARTITION BY url_path ORDER BY ts, request_id),
       frame AS (PARTITION BY url_path ORDER BY ts, request_id ROWS BETWEEN 200 PRECEDING AND 20 FOLLOWING)
