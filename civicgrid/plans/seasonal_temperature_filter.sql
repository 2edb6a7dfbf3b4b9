-- Readings at or under their month's temperature ceiling.
WITH r AS (SELECT *, try_strptime(replace(ts_text, '_', ' '), '%Y-%m-%d %H:%M:%S') AS ts FROM risk_readings)
SELECT ts_text, ts, source_file, district_en, unit_en, temp, humidity, noise
FROM r
WHERE ts IS NOT NULL AND temp <= CASE WHEN month(ts) IN (12, 1, 2) THEN 30 WHEN month(ts) IN (6, 7, 8) THEN 40 ELSE 35 END
