WITH live AS (
    SELECT * FROM kv_commands WHERE command IN ('SET', 'DEL')
    QUALIFY row_number() OVER (PARTITION BY db, key_name ORDER BY seq DESC) = 1 AND command = 'SET'
),
requests AS (
    SELECT DISTINCT c.seq, c.command, l.text_value, {db: c.db, name: c.key_name} AS source,
           if(c.command = 'MOVE', {db: c.amount::INT, name: c.key_name}, {db: c.db, name: c.new_key}) AS target
    FROM kv_commands c JOIN live l USING (db, key_name)
    WHERE c.command IN ('RENAME', 'RENAMENX') AND c.new_key IS NOT NULL
       OR c.command = 'MOVE' AND c.amount BETWEEN 0 AND 15
),
shared AS (
    SELECT used FROM (SELECT seq, source AS used FROM requests UNION SELECT seq, target FROM requests)
    GROUP BY used HAVING count(*) > 1
),
accepted AS (
    SELECT * FROM requests
    WHERE source != target AND source NOT IN (FROM shared) AND target NOT IN (FROM shared)
      AND (command = 'RENAME' OR target NOT IN (SELECT {db: db, name: key_name} FROM live))
)
SELECT db, key_name, text_value, false AS moved FROM live
WHERE {db: db, name: key_name} NOT IN (SELECT source FROM accepted UNION ALL SELECT target FROM accepted)
UNION ALL
SELECT target.db, target.name, text_value, true FROM accepted
