WITH instance_events AS (
    SELECT DISTINCT *, split_part(entry_key, '/', 3) AS service, split_part(entry_key, '/', 4) AS instance
    FROM registry_events
    WHERE op IN ('put', 'keepalive', 'delete') AND regexp_full_match(entry_key, '/services/[^/]+/[^/]+')
),
spans AS (
    SELECT *, lead((ts, seq)) OVER history AS next_event,
           last_value(CASE WHEN op = 'put' THEN if(json_valid(entry_value), entry_value, '{}') END IGNORE NULLS)
               OVER history AS address
    FROM instance_events
    WINDOW history AS (PARTITION BY entry_key ORDER BY ts, seq)
)
SELECT l.seq AS lookup_seq, s.instance, s.service,
       CASE WHEN json_type(address, '$.host') = 'VARCHAR' THEN json_extract_string(address, '$.host') END AS host,
       CASE WHEN json_type(address, '$.port') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(address, '$.port') AS INT) END AS port
FROM (SELECT DISTINCT * FROM registry_events WHERE op = 'discover') l
JOIN spans s ON l.entry_key = '/services/' || s.service
WHERE s.op != 'delete' AND (s.ts, s.seq) < (l.ts, l.seq) AND l.ts < s.ts + INTERVAL 10 SECONDS
  AND (s.next_event IS NULL OR s.next_event > (l.ts, l.seq))
