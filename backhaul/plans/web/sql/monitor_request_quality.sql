WITH requests AS (
    SELECT ts::DATE AS log_date, client_id, remote_addr, status, count(*) AS copies
    FROM http_requests GROUP BY request_id, log_date, client_id, remote_addr, status
), calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date FROM requests
), days AS (
    SELECT log_date, count(copies)::DOUBLE AS volume, (sum(copies) - volume) / sum(copies) AS repeat_rate,
           (volume - count(client_id)) / nullif(volume, 0) AS null_client_id,
           (volume - count(remote_addr)) / nullif(volume, 0) AS null_remote_addr,
           (volume - count(status)) / nullif(volume, 0) AS null_status
    FROM calendar LEFT JOIN requests USING (log_date) GROUP BY log_date
), history AS (
    SELECT log_date, metric, metric_value,
           median(metric_value) OVER (
               PARTITION BY metric ORDER BY log_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM days UNPIVOT INCLUDE NULLS (
        metric_value FOR metric IN (volume, repeat_rate, null_client_id, null_remote_addr, null_status)
    )
)
SELECT *, coalesce(abs(metric_value - baseline) > 0.5 * baseline + 1e-9, false) AS alert FROM history
