WITH instance_events AS (
    SELECT DISTINCT *, split_part(entry_key, '/', 3) AS service, split_part(entry_key, '/', 4) AS instance
    FROM registry_events
    WHERE op IN ('put', 'keepalive', 'delete') AND regexp_full_match(entry_key, '/services/[^/]+/[^/]+')
)
SELECT entry_key, ts + INTERVAL 10 SECONDS AS lost_at
FROM instance_events
QUALIFY op != 'delete' AND coalesce(lead(ts) OVER (PARTITION BY entry_key ORDER BY ts, seq) > lost_at, true)
    AND lost_at <= date_trunc('millisecond', max(ts) OVER ()) - INTERVAL 3 DAYS
