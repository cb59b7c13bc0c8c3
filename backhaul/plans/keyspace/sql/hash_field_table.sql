WITH fields AS (
    SELECT db, key_name, member_name AS field, text_value AS value
    FROM kv_commands h
    WHERE command = 'HSET' AND member_name IS NOT NULL AND NOT EXISTS (
        FROM kv_commands d WHERE d.command = 'DEL' AND d.db = h.db AND d.key_name = h.key_name AND d.seq > h.seq
    )
    QUALIFY row_number() OVER (PARTITION BY db, key_name, member_name ORDER BY seq DESC) = 1
)
SELECT * FROM fields
