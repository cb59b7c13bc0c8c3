SELECT DISTINCT m.seq, b.queue_name, m.exchange_name, m.routing_key
FROM mq_messages m JOIN mq_bindings b ON b.exchange_name = m.exchange_name
WHERE b.exchange_type = 'headers' AND len(list_filter(coalesce(b.headers, []), lambda bound:
    len(list_filter(coalesce(m.headers, []), lambda sent: sent.name = bound.name AND sent.value = bound.value)) = 0
)) = 0
