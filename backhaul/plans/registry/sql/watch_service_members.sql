WITH instance_events AS (
    SELECT DISTINCT *, split_part(entry_key, '/', 3) AS service, split_part(entry_key, '/', 4) AS instance
    FROM registry_events
    WHERE op IN ('put', 'keepalive', 'delete') AND regexp_full_match(entry_key, '/services/[^/]+/[^/]+')
),
spans AS (SELECT *, lead((ts, seq)) OVER (PARTITION BY entry_key ORDER BY ts, seq) AS next_event FROM instance_events),
members AS (
    SELECT e.seq, s.instance AS member
    FROM instance_events e JOIN spans s ON s.service = e.service
    WHERE e.op != 'keepalive' AND s.op != 'delete' AND (s.ts, s.seq) <= (e.ts, e.seq)
      AND e.ts < s.ts + INTERVAL 10 SECONDS AND (s.next_event IS NULL OR s.next_event > (e.ts, e.seq))
)
SELECT seq, op, service, instance, count(member)::INT AS member_count,
       coalesce(string_agg(member, ',' ORDER BY member), '') AS members
FROM instance_events LEFT JOIN members USING (seq)
WHERE op != 'keepalive'
GROUP BY ALL
