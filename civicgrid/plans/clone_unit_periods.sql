-- Copies of the lowest-code unit's 2026 rows under the next registry code of its district.
WITH district_keys AS (
    SELECT dkey, min(district) AS district
    FROM (SELECT DISTINCT district, regexp_replace(lower(regexp_replace(district_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS dkey FROM unit_registry)
    GROUP BY dkey HAVING count(*) = 1
), unit_keys AS (
    SELECT district, regexp_replace(lower(regexp_replace(unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS ukey, count(*) AS matches, min(unit_code) AS code, min(unit) AS unit
    FROM unit_registry WHERE unit_en IS NOT NULL
    GROUP BY 1, 2
), timed AS (
    SELECT *, try_strptime(replace(ts_text, '_', ' '), '%Y-%m-%d %H:%M:%S') AS ts FROM risk_readings
), resolved AS (
    SELECT t.*, u.code AS unit_code
    FROM timed t
    JOIN district_keys d ON d.dkey = regexp_replace(lower(regexp_replace(t.district_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g')
    JOIN unit_keys u ON u.district = d.district AND u.ukey = regexp_replace(lower(regexp_replace(t.unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AND u.matches = 1
    WHERE t.ts IS NOT NULL
), kept AS (
    SELECT *, CASE WHEN temp < 27 THEN temp WHEN temp >= 27 THEN -8.78469475556::DOUBLE * 1.0 * 1.0 + 1.61139411::DOUBLE * temp * 1.0 + 2.33854883889::DOUBLE * 1.0 * humidity + -0.14611605::DOUBLE * temp * humidity + -0.012308094::DOUBLE * (temp * temp) * 1.0 + -0.0164248277778::DOUBLE * 1.0 * (humidity * humidity) + 0.002211732::DOUBLE * (temp * temp) * humidity + 0.00072546::DOUBLE * temp * (humidity * humidity) + -0.000003582::DOUBLE * (temp * temp) * (humidity * humidity) END AS heat_index FROM resolved WHERE temp <= CASE WHEN month(ts) IN (12, 1, 2) THEN 30 WHEN month(ts) IN (6, 7, 8) THEN 40 ELSE 35 END
), rollup AS (
    SELECT unit_code, year(ts) AS year, month(ts) AS month,
           CASE WHEN month(ts) IN (3, 4, 5) THEN '봄' WHEN month(ts) IN (6, 7, 8) THEN '여름'
                WHEN month(ts) IN (9, 10, 11) THEN '가을' ELSE '겨울' END AS season,
           count(*) AS readings,
           avg(temp) AS temp_avg, avg(humidity) AS humidity_avg, avg(noise) AS noise_avg,
           avg(heat_index) AS heat_index_avg,
           avg(CASE WHEN heat_index > 35 THEN 1 ELSE 0 END) AS high_temp_rate,
           avg(CASE WHEN temp < 5 THEN 1 ELSE 0 END) AS low_temp_rate,
           avg(CASE WHEN humidity < 30 OR humidity > 80 THEN 1 ELSE 0 END) AS humidity_rate,
           avg(CASE WHEN noise > 55 THEN 1 ELSE 0 END) AS noise_rate,
           (list(hospitals ORDER BY ts, hospitals) FILTER (WHERE hospitals IS NOT NULL))[1] AS hospitals,
           (list(park_area ORDER BY ts, park_area) FILTER (WHERE park_area IS NOT NULL))[1] AS park_area,
           (list(smoke_free_zones ORDER BY ts, smoke_free_zones) FILTER (WHERE smoke_free_zones IS NOT NULL))[1] AS smoke_free_zones
    FROM kept
    GROUP BY unit_code, year(ts), month(ts)
), source AS (
    SELECT min(unit_code) AS code FROM rollup WHERE year = 2026
), target AS (
    SELECT min(r.unit_code) AS code
    FROM unit_registry r, unit_registry s, source
    WHERE s.unit_code = source.code AND r.district = s.district AND r.unit_code > source.code
)
SELECT t.code AS unit_code, g.unit, x.year, x.month, x.readings, x.temp_avg, x.noise_avg
FROM rollup x
JOIN source ON x.unit_code = source.code
JOIN target t ON t.code IS NOT NULL
JOIN unit_registry g ON g.unit_code = t.code
WHERE x.year = 2026
  AND NOT EXISTS (SELECT 1 FROM rollup y WHERE y.unit_code = t.code AND y.year = x.year AND y.month = x.month)
