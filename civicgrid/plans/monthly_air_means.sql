-- Monthly PM means per district station, inner gaps interpolated, trailing gaps carried forward.
WITH station_rows AS (
    SELECT station AS district, TRY_CAST(substr(stamp, 1, 4) AS INTEGER) AS year,
           TRY_CAST(substr(stamp, 5, 2) AS INTEGER) AS month,
           CASE WHEN regexp_full_match(trim(pm25), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pm25) AS DOUBLE) END AS pm25,
           CASE WHEN regexp_full_match(trim(pm10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pm10) AS DOUBLE) END AS pm10
    FROM air_history
    WHERE station IN (SELECT district FROM unit_registry)
), station_months AS (
    SELECT district, year, month, avg(pm25) AS pm25, avg(pm10) AS pm10
    FROM station_rows WHERE year IS NOT NULL AND month IS NOT NULL
    GROUP BY district, year, month
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY year, month) AS i FROM station_months
), bracketed AS (
    SELECT *,
           last_value(CASE WHEN pm25 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY district ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm25_pi,
           last_value(pm25 IGNORE NULLS) OVER (PARTITION BY district ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm25_pv,
           first_value(CASE WHEN pm25 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY district ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm25_ni,
           first_value(pm25 IGNORE NULLS) OVER (PARTITION BY district ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm25_nv,
           last_value(CASE WHEN pm10 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY district ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm10_pi,
           last_value(pm10 IGNORE NULLS) OVER (PARTITION BY district ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pm10_pv,
           first_value(CASE WHEN pm10 IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY district ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm10_ni,
           first_value(pm10 IGNORE NULLS) OVER (PARTITION BY district ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pm10_nv
    FROM numbered
), air AS (
    SELECT district, year, month,
           CASE WHEN pm25 IS NOT NULL THEN pm25
                WHEN pm25_pi IS NOT NULL AND pm25_ni IS NOT NULL THEN pm25_pv + (pm25_nv - pm25_pv) * (i - pm25_pi) / (pm25_ni - pm25_pi)
                WHEN pm25_pi IS NOT NULL THEN pm25_pv END AS pm25,
           CASE WHEN pm10 IS NOT NULL THEN pm10
                WHEN pm10_pi IS NOT NULL AND pm10_ni IS NOT NULL THEN pm10_pv + (pm10_nv - pm10_pv) * (i - pm10_pi) / (pm10_ni - pm10_pi)
                WHEN pm10_pi IS NOT NULL THEN pm10_pv END AS pm10
    FROM bracketed
)
SELECT * FROM air
