WITH pads AS (
    SELECT xor(block, repeat(unhex('36'), 64)::BIT)::BLOB AS inner_pad,
           xor(block, repeat(unhex('5c'), 64)::BIT)::BLOB AS outer_pad
    FROM (SELECT (encode('secret') || repeat(unhex('00'), 58))::BIT AS block)
)
SELECT DISTINCT request_id, ts, status,
       sha256((SELECT outer_pad FROM pads) || unhex(sha256((SELECT inner_pad FROM pads) || encode(client_id))))
           AS client_hash,
       regexp_replace(remote_addr, '[^.:]*$', '*') AS masked_addr,
       rpad(remote_user[1:1], length(remote_user)::INT, '*') AS masked_user, split_part(url, '?', 1) AS url_path
FROM http_requests
