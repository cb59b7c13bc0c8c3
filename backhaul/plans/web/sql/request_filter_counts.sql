WITH counts AS (
    SELECT count(*) FILTER (http_method = 'POST' AND status = 200) AS "equal",
           count(*) FILTER (status BETWEEN 400 AND 499) AS "range",
           count(*) FILTER (status != 200 OR bytes_sent > 10000) AS "or",
           count(*) FILTER (bytes_sent > 1000) AS "not",
           count(*) FILTER (status = 200 AND version_tag != 'v2' OR status != 200 AND version_tag = 'v2') AS "xor",
           count(*) FILTER (status IN (301, 302, 304)) AS "in",
           count(*) FILTER (status NOT IN (200, 304)) AS "not_in",
           count(*) FILTER (contains(translate(referer, 'SHOP', 'shop'), 'shop.')) AS "like",
           count(*) FILTER (regexp_matches(url, '[?&]page=[0-9]{2}')) AS "regex",
           count(*) - count(remote_user) AS "null",
           count(referer) AS "not_null",
           count(*) FILTER (content_type IS NOT DISTINCT FROM content_encoding) AS "null_safe"
    FROM (SELECT DISTINCT * FROM http_requests)
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME filter_name VALUE requests)
