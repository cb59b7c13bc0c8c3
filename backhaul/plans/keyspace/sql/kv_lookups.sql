WITH commands AS (SELECT DISTINCT * FROM kv_commands)
SELECT r.seq, r.db, r.key_name, r.command, coalesce(w.command = 'SET', false) AS found,
       CASE WHEN r.command = 'GET' AND w.command = 'SET' THEN w.text_value END AS text_value
FROM (FROM commands WHERE command IN ('GET', 'EXISTS')) r
ASOF LEFT JOIN (FROM commands WHERE command IN ('SET', 'DEL')) w
    ON r.db = w.db AND r.key_name = w.key_name AND r.seq > w.seq
