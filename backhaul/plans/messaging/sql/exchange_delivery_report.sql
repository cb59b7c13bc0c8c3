WITH reached AS (
    SELECT m.seq, count(DISTINCT b.queue_name) AS queues
    FROM mq_messages m JOIN mq_bindings b ON b.exchange_name = m.exchange_name
    WHERE b.exchange_type = 'direct' AND b.binding_key = m.routing_key
    OR b.exchange_type = 'fanout'
    OR b.exchange_type = 'topic' AND regexp_full_match(
        if(m.routing_key = '', '', m.routing_key || '.'),
        if(b.binding_key = '', '', array_to_string([
            CASE word WHEN '*' THEN '[^.]*\.' WHEN '#' THEN '([^.]*\.)*' ELSE regexp_escape(word) || '\.' END
            FOR word IN string_split(b.binding_key, '.')
        ], ''))
    )
    OR b.exchange_type = 'headers' AND len(list_filter(coalesce(b.headers, []), lambda bound:
        len(list_filter(coalesce(m.headers, []), lambda sent: sent.name = bound.name AND sent.value = bound.value)) = 0
    )) = 0
    GROUP BY m.seq
),
routed AS (
    SELECT DISTINCT seq, exchange_name, ts::DATE AS day, if(exchange_name = '', 1, coalesce(queues, 0)) AS copies
    FROM mq_messages LEFT JOIN reached USING (seq)
)
SELECT exchange_name, day, count(*) AS messages, sum(copies)::BIGINT AS deliveries,
       count(*) FILTER (copies = 0) AS unroutable
FROM routed
GROUP BY ALL
