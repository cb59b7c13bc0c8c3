-- In hex, 'foo' is 666F6F and 'bar' is 626172.
WITH files AS (
    SELECT file_id, hex(content) AS bytes FROM stored_files
    WHERE content IS NOT NULL AND regexp_matches(file_path, '\.(txt|md|js|css)$', 'i')
)
SELECT file_id, nullif(length(regexp_extract(bytes, '^(?:..)*?666F6F')), 0) // 2 - 3 AS match_offset,
       md5(unhex(regexp_replace(bytes, '^((?:..)*?)666F6F', '\1626172'))) AS content_md5
FROM files
