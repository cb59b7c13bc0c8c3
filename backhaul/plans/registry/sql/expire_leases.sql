WITH instance_events AS (
    SELECT DISTINCT *, split_part(entry_key, '/', 3) AS service, split_part(entry_key, '/', 4) AS instance
    FROM registry_events
    WHERE op IN ('put', 'keepalive', 'delete') AND regexp_full_match(entry_key, '/services/[^/]+/[^/]+')
),
marked AS (
    SELECT *, coalesce(lag(op) OVER history != 'delete' AND ts <= lag(ts) OVER history + INTERVAL 10 SECONDS, false)
                  AS in_time
    FROM instance_events
    WINDOW history AS (PARTITION BY entry_key ORDER BY ts, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT in_time) OVER (PARTITION BY entry_key ORDER BY ts, seq) AS lease FROM marked
)
SELECT entry_key, max(ts) + INTERVAL 10 SECONDS AS lost_at, min(ts) AS leased_at, count(*) AS heartbeats
FROM numbered
GROUP BY entry_key, lease
HAVING NOT bool_or(op = 'delete')
