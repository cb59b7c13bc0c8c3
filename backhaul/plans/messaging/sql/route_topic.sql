SELECT DISTINCT m.seq, b.queue_name, m.exchange_name, m.routing_key
FROM mq_messages m JOIN mq_bindings b ON b.exchange_name = m.exchange_name
WHERE b.exchange_type = 'topic' AND regexp_full_match(
    if(m.routing_key = '', '', m.routing_key || '.'),
    if(b.binding_key = '', '', array_to_string([
        CASE word WHEN '*' THEN '[^.]*\.' WHEN '#' THEN '([^.]*\.)*' ELSE regexp_escape(word) || '\.' END
        FOR word IN string_split(b.binding_key, '.')
    ], ''))
)
