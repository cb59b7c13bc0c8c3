WITH live AS (
    SELECT * FROM kv_commands WHERE command IN ('SET', 'DEL')
    QUALIFY row_number() OVER (PARTITION BY db, key_name ORDER BY seq DESC) = 1 AND command = 'SET'
)
SELECT db, key_name, text_value, seq AS set_seq, ts AS set_at FROM live
