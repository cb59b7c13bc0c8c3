WITH commands AS (
    SELECT DISTINCT * FROM kv_commands
    WHERE command = 'DEL'
       OR member_name IS NOT NULL AND (command = 'ZREM' OR command IN ('ZADD', 'ZINCRBY') AND isfinite(score))
),
scores AS (
    SELECT db, key_name, member_name, sum(score) AS score
    FROM commands c
    WHERE command IN ('ZADD', 'ZINCRBY')
      AND NOT EXISTS (
          FROM commands r WHERE r.command = 'DEL' AND r.db = c.db AND r.key_name = c.key_name AND r.seq > c.seq
      )
      AND NOT EXISTS (
          FROM commands r WHERE r.command IN ('ZADD', 'ZREM') AND r.db = c.db AND r.key_name = c.key_name
                            AND r.member_name = c.member_name AND r.seq > c.seq
      )
    GROUP BY ALL
)
SELECT db, key_name, count(*) AS members, count(*) FILTER (score BETWEEN 10 AND 100) AS in_range
FROM scores
GROUP BY ALL
