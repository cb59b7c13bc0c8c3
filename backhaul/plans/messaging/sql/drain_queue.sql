SELECT DISTINCT seq, routing_key AS queue_name, ts, octet_length(body) AS body_bytes, md5(body) AS body_md5
FROM mq_messages
WHERE exchange_name = ''
