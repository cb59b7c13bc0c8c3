SELECT entry_key, entry_value, seq
FROM registry_events
WHERE op IN ('put', 'delete') AND starts_with(entry_key, '/config/')
QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY seq DESC) = 1 AND op = 'put'
