-- Station-hour records with a valid yyyyMMddHH stamp (hours 01-24), values as numbers.
WITH parsed AS (
    SELECT station, stamp, pm25, pm10,
           try_strptime(substr(stamp, 1, 8), '%Y%m%d') AS day,
           TRY_CAST(substr(stamp, 9, 2) AS INTEGER) AS hh
    FROM air_history
)
SELECT station, stamp,
       day + hh * INTERVAL 1 HOUR AS measured_at,
       CAST(substr(stamp, 5, 2) AS INTEGER) AS month_of_stamp,
       CASE WHEN regexp_full_match(trim(pm25), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pm25) AS DOUBLE) END AS pm25,
       CASE WHEN regexp_full_match(trim(pm10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pm10) AS DOUBLE) END AS pm10
FROM parsed
WHERE regexp_full_match(stamp, '[0-9]{10}') AND hh BETWEEN 1 AND 24 AND day IS NOT NULL
