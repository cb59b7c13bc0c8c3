SELECT DISTINCT seq, ts::DATE AS change_date, strftime(ts, '%H:%M:%S') AS change_time,
       year(ts)::INT AS ts_year, month(ts)::INT AS ts_month, day(ts)::INT AS ts_day,
       hour(ts)::INT AS ts_hour, minute(ts)::INT AS ts_minute, second(ts)::INT AS ts_second,
       make_date(year(ts), 1, 1) + 99 AS day_100, strftime(ts, '%H:00:00') AS hour_start,
       order_date + 30 AS due_date, order_date - 7 AS week_before, (ts::DATE - order_date)::INT AS days_between,
       (epoch_us(ts) - epoch_us(order_date)) // 3600000000 AS hours_between,
       (epoch_us(ts) - epoch_us(order_date)) // 1000000 AS seconds_between,
       coalesce(order_date, ts::DATE) AS effective_date, nullif(order_date, ts::DATE) AS other_date,
       CASE WHEN order_date < ts::DATE THEN 'backdated' ELSE 'current' END AS timing
FROM shop_changes
WHERE op = 'save_order'
