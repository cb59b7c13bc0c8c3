SELECT DISTINCT request_id, ts, (DATE '2022-02-01' - ts::DATE)::INT AS age_days,
       CASE WHEN age_days <= 7 THEN 'hot' WHEN age_days <= 14 THEN 'cold' ELSE 'archive' END AS tier
FROM http_requests
WHERE age_days <= 28
