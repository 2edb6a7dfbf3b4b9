-- Summary of in-range mean temperature per district.
WITH delivered AS (
    SELECT * FROM sensor_log
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY record_no) = 1
), typed AS (
    SELECT record_no, serial,
           try_strptime(replace(ts_text, '_', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
           collected_at,
           NULLIF(regexp_replace(zone_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS zone_type,
           NULLIF(regexp_replace(district, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS district,
           NULLIF(regexp_replace(unit, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS unit,
           CASE WHEN isnan(temp_mean) THEN NULL ELSE temp_mean END AS temp_mean,
           CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max,
           CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
           CASE WHEN isnan(humidity_mean) THEN NULL ELSE humidity_mean END AS humidity_mean,
           CASE WHEN isnan(humidity_max) THEN NULL ELSE humidity_max END AS humidity_max,
           CASE WHEN isnan(humidity_min) THEN NULL ELSE humidity_min END AS humidity_min,
           CASE WHEN isnan(lux_mean) THEN NULL ELSE lux_mean END AS lux_mean,
           CASE WHEN isnan(lux_max) THEN NULL ELSE lux_max END AS lux_max,
           CASE WHEN isnan(lux_min) THEN NULL ELSE lux_min END AS lux_min,
           CASE WHEN isnan(uv_mean) THEN NULL ELSE uv_mean END AS uv_mean,
           CASE WHEN isnan(uv_max) THEN NULL ELSE uv_max END AS uv_max,
           CASE WHEN isnan(uv_min) THEN NULL ELSE uv_min END AS uv_min,
           CASE WHEN isnan(noise_mean) THEN NULL ELSE noise_mean END AS noise_mean,
           CASE WHEN isnan(noise_max) THEN NULL ELSE noise_max END AS noise_max,
           CASE WHEN isnan(noise_min) THEN NULL ELSE noise_min END AS noise_min,
           CASE WHEN isnan(vibration_x) THEN NULL ELSE vibration_x END AS vibration_x,
           CASE WHEN isnan(vibration_y) THEN NULL ELSE vibration_y END AS vibration_y,
           CASE WHEN isnan(vibration_z) THEN NULL ELSE vibration_z END AS vibration_z
    FROM delivered
), readings AS (
    SELECT * FROM typed WHERE ts IS NOT NULL
), t AS (
    SELECT district, CASE WHEN temp_mean BETWEEN -30 AND 50 THEN temp_mean END AS v
    FROM readings WHERE district IS NOT NULL
)
SELECT district, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM t GROUP BY district
