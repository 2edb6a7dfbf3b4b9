-- Per-sensor linear gap filling of mean measures by row position.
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
), numbered AS (
    SELECT record_no, serial, ts, temp_mean, humidity_mean, lux_mean, uv_mean, noise_mean,
           row_number() OVER (PARTITION BY serial ORDER BY ts, record_no) AS i
    FROM readings WHERE serial IS NOT NULL
), bracketed AS (
    SELECT *,
           last_value(CASE WHEN temp_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_mean_pi,
           last_value(temp_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_mean_pv,
           first_value(CASE WHEN temp_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_mean_ni,
           first_value(temp_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS temp_mean_nv,
           last_value(CASE WHEN humidity_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS humidity_mean_pi,
           last_value(humidity_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS humidity_mean_pv,
           first_value(CASE WHEN humidity_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS humidity_mean_ni,
           first_value(humidity_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS humidity_mean_nv,
           last_value(CASE WHEN lux_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lux_mean_pi,
           last_value(lux_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lux_mean_pv,
           first_value(CASE WHEN lux_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lux_mean_ni,
           first_value(lux_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lux_mean_nv,
           last_value(CASE WHEN uv_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv_mean_pi,
           last_value(uv_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv_mean_pv,
           first_value(CASE WHEN uv_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS uv_mean_ni,
           first_value(uv_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS uv_mean_nv,
           last_value(CASE WHEN noise_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS noise_mean_pi,
           last_value(noise_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS noise_mean_pv,
           first_value(CASE WHEN noise_mean IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS noise_mean_ni,
           first_value(noise_mean IGNORE NULLS) OVER (PARTITION BY serial ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS noise_mean_nv
    FROM numbered
)
SELECT record_no, serial, ts,
       CASE WHEN temp_mean IS NOT NULL THEN temp_mean
                WHEN temp_mean_pi IS NOT NULL AND temp_mean_ni IS NOT NULL THEN temp_mean_pv + (temp_mean_nv - temp_mean_pv) * (i - temp_mean_pi) / (temp_mean_ni - temp_mean_pi)
                WHEN temp_mean_pi IS NOT NULL THEN temp_mean_pv
                WHEN temp_mean_ni IS NOT NULL THEN temp_mean_nv END AS temp_mean,
       CASE WHEN humidity_mean IS NOT NULL THEN humidity_mean
                WHEN humidity_mean_pi IS NOT NULL AND humidity_mean_ni IS NOT NULL THEN humidity_mean_pv + (humidity_mean_nv - humidity_mean_pv) * (i - humidity_mean_pi) / (humidity_mean_ni - humidity_mean_pi)
                WHEN humidity_mean_pi IS NOT NULL THEN humidity_mean_pv
                WHEN humidity_mean_ni IS NOT NULL THEN humidity_mean_nv END AS humidity_mean,
       CASE WHEN lux_mean IS NOT NULL THEN lux_mean
                WHEN lux_mean_pi IS NOT NULL AND lux_mean_ni IS NOT NULL THEN lux_mean_pv + (lux_mean_nv - lux_mean_pv) * (i - lux_mean_pi) / (lux_mean_ni - lux_mean_pi)
                WHEN lux_mean_pi IS NOT NULL THEN lux_mean_pv
                WHEN lux_mean_ni IS NOT NULL THEN lux_mean_nv END AS lux_mean,
       CASE WHEN uv_mean IS NOT NULL THEN uv_mean
                WHEN uv_mean_pi IS NOT NULL AND uv_mean_ni IS NOT NULL THEN uv_mean_pv + (uv_mean_nv - uv_mean_pv) * (i - uv_mean_pi) / (uv_mean_ni - uv_mean_pi)
                WHEN uv_mean_pi IS NOT NULL THEN uv_mean_pv
                WHEN uv_mean_ni IS NOT NULL THEN uv_mean_nv END AS uv_mean,
       CASE WHEN noise_mean IS NOT NULL THEN noise_mean
                WHEN noise_mean_pi IS NOT NULL AND noise_mean_ni IS NOT NULL THEN noise_mean_pv + (noise_mean_nv - noise_mean_pv) * (i - noise_mean_pi) / (noise_mean_ni - noise_mean_pi)
                WHEN noise_mean_pi IS NOT NULL THEN noise_mean_pv
                WHEN noise_mean_ni IS NOT NULL THEN noise_mean_nv END AS noise_mean
FROM bracketed
UNION ALL
SELECT record_no, serial, ts, temp_mean, humidity_mean, lux_mean, uv_mean, noise_mean FROM readings WHERE serial IS NULL
