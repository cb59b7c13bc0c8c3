WITH fields AS (
    SELECT DISTINCT request_id, ts,
           coalesce(nullif(regexp_replace(
               replace(replace(COLUMNS([
                   'remote_addr', 'remote_user', 'http_method', 'url', 'http_version', 'status', 'bytes_sent',
                   'referer', 'user_agent'
               ])::VARCHAR, '\', '\\'), '"', '\"'), '[\x00-\x1f]', ' ', 'g'
           ), ''), '-') AS '\0'
    FROM http_requests
)
SELECT strftime(ts, '%Y%m%d') AS log_day,
       printf('%s - %s [%s +0000] "%s %s HTTP/%s" %s %s "%s" "%s"', remote_addr, remote_user,
              strftime(ts, '%d/%b/%Y:%H:%M:%S'), http_method, url, http_version, status, bytes_sent, referer,
              user_agent) AS line
FROM fields
