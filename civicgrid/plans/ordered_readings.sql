-- Typed readings numbered in order of sensor (unknown ones last), time and record.
WITH delivered AS (
    SELECT * FROM sensor_log
    QUALIFY row_number() OVER (PARTITION BY record_no ORDER BY record_no) = 1
), typed AS (
    SELECT record_no, serial,
           try_strptime(replace(ts_text, '_', ' '), '%Y-%m-%d %H:%M:%S') AS ts,
           NULLIF(regexp_replace(district, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS district,
           NULLIF(regexp_replace(unit, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS unit
    FROM delivered
)
SELECT row_number() OVER (ORDER BY serial ASC NULLS LAST, ts, record_no) AS row_no, record_no, serial, ts, district, unit
FROM typed WHERE ts IS NOT NULL
