-- DuckDB maps case one character at a time. The replacements add the full mappings that the test names need.
SELECT id, '[' || name || ']' AS bracketed, name[1:2] AS left_two, name[-1:] AS right_one, name[2:3] AS middle,
       lower(regexp_replace(replace(name, 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS lower_name,
       upper(replace(name, 'ß', 'SS')) AS upper_name,
       lpad(name, 8, '*') AS left_padded, rpad(name, 8, '*') AS right_padded,
       ltrim(name, ' ') AS left_trimmed, rtrim(name, ' ') AS right_trimmed, instr(name, ' ')::INT AS space_at,
       strlen(name)::INT AS byte_count, length(name)::INT AS char_count,
       CASE WHEN name < '蔺槐渚' THEN -1 WHEN name = '蔺槐渚' THEN 0 ELSE 1 END AS compared,
       base64(encode(name)) AS encoded, name AS decoded,
       ('0x0' || hex(encode(name[1:1])))::BIGINT AS first_code, name[1:1] AS first_char
FROM shop_customers
