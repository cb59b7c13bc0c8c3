WITH existing AS (
    SELECT * FROM kv_commands WHERE command IN ('SET', 'HSET', 'ZADD', 'ZINCRBY', 'DEL')
    QUALIFY row_number() OVER (PARTITION BY db, key_name ORDER BY seq DESC) = 1 AND command != 'DEL'
),
patterns (key_pattern, regex) AS (
    VALUES ('*', '.*'), ('cache:*', 'cache:.*'), ('board:*:w?', 'board:.*:w.'), ('[ps]*:b*', '[ps].*:b.*')
)
SELECT key_pattern, db, key_name,
       CASE command WHEN 'SET' THEN 'string' WHEN 'HSET' THEN 'hash' ELSE 'zset' END AS key_type
FROM existing JOIN patterns ON regexp_full_match(key_name, regex, 's')
