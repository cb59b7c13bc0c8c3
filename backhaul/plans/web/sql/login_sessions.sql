WITH requests AS (
    SELECT DISTINCT request_id, ts, client_id, remote_user,
           CASE WHEN url = '/login' AND ret_code = 0 THEN 'relogin'
                WHEN url = '/logout' AND ret_code IS NULL THEN 'logout' END AS boundary
    FROM http_requests
    WHERE client_id IS NOT NULL
),
numbered AS (SELECT *, count(boundary) OVER (PARTITION BY client_id ORDER BY ts, request_id) AS stretch FROM requests),
logins AS (
    SELECT *, ts + INTERVAL 1 HOUR AS expiry, lead(ts) OVER history AS next_ts, lead(boundary) OVER history AS next_kind
    FROM numbered
    WHERE boundary IS NOT NULL
    WINDOW history AS (PARTITION BY client_id ORDER BY stretch)
    QUALIFY boundary = 'relogin'
)
SELECT request_id AS login_request_id, client_id, remote_user, ts AS started_at,
       if(next_ts < expiry, next_ts, expiry) AS ended_at, if(next_ts < expiry, next_kind, 'expired') AS end_reason,
       (SELECT count(*) FROM numbered r
        WHERE r.client_id = l.client_id AND r.stretch = l.stretch AND r.boundary IS NULL AND r.ts < l.expiry
       ) AS requests
FROM logins l
