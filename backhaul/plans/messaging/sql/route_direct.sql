SELECT DISTINCT m.seq, b.queue_name, m.exchange_name, m.routing_key
FROM mq_messages m JOIN mq_bindings b ON b.exchange_name = m.exchange_name
WHERE b.exchange_type = 'direct' AND b.binding_key = m.routing_key
