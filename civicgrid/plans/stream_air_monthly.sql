-- Monthly PM means and record counts per district station over the whole history.
WITH station_rows AS (
    SELECT station AS district, TRY_CAST(substr(stamp, 1, 4) AS INTEGER) AS year,
           TRY_CAST(substr(stamp, 5, 2) AS INTEGER) AS month,
           CASE WHEN regexp_full_match(trim(pm25), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pm25) AS DOUBLE) END AS pm25,
           CASE WHEN regexp_full_match(trim(pm10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pm10) AS DOUBLE) END AS pm10
    FROM air_history
    WHERE station IN (SELECT district FROM unit_registry)
)
SELECT district, year, month, avg(pm25) AS pm25, avg(pm10) AS pm10, count(*) AS records
FROM station_rows GROUP BY district, year, month
