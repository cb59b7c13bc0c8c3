SELECT line, count(*) AS copies
FROM (
    SELECT unnest(regexp_split_to_array(text, '[\r\n]')) AS line
    FROM (SELECT text FROM documents UNION ALL SELECT text FROM conversations)
)
WHERE line != ''
GROUP BY line
