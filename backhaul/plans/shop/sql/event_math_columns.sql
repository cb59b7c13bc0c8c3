WITH measures AS (SELECT event_id, CASE WHEN isfinite(value) THEN value / 100 END AS x FROM events)
SELECT event_id, x, CASE WHEN isfinite(exp(x)) THEN exp(x) END AS exp_x,
       CASE WHEN x > 0 THEN ln(x) END AS ln_x, CASE WHEN x > 0 THEN log2(x) END AS log2_x,
       CASE WHEN x > 0 THEN log10(x) END AS log10_x, CASE WHEN isfinite(pow(x, 3)) THEN pow(x, 3) END AS cube_x,
       CASE WHEN x >= 0 THEN sqrt(x) END AS sqrt_x, sin(x) AS sin_x, cos(x) AS cos_x, tan(x) AS tan_x,
       CASE WHEN isfinite(1 / tan(x)) THEN 1 / tan(x) END AS cot_x,
       CASE WHEN abs(x) <= 1 THEN asin(x) END AS asin_x, CASE WHEN abs(x) <= 1 THEN acos(x) END AS acos_x,
       atan(x) AS atan_x
FROM measures
