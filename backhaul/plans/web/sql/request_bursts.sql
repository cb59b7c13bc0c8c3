SELECT request_id, remote_addr, ts,
       count(*) OVER recent AS recent_requests,
       count(CASE WHEN status >= 400 THEN 1 END) OVER recent AS recent_failures,
       (sum(bytes_sent) OVER recent)::DECIMAL(38, 0) AS recent_bytes,
       max(bytes_sent) OVER recent AS largest_bytes,
       (min({'ts': ts, 'id': request_id}) OVER recent).id AS first_request_id,
       count(*) OVER recent > 10 AS over_limit
FROM (SELECT DISTINCT request_id, remote_addr, ts, status, bytes_sent FROM http_requests)
WINDOW recent AS (PARTITION BY remote_addr ORDER BY ts RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW)
