-- Facility figures carried from each unit's earliest earlier month that has any.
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
), station_rows AS (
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
), exposed AS (
    SELECT r.*, g.district, a.pm25, a.pm10,
           (CASE WHEN pm25 > 35 THEN 3 WHEN pm25 > 25 THEN 2 WHEN pm25 > 15 THEN 1 ELSE 0 END) * 0.20::DOUBLE
           + (CASE WHEN pm10 > 100 THEN 2 WHEN pm10 > 50 THEN 1 ELSE 0 END) * 0.10::DOUBLE
           + (CASE WHEN heat_index_avg > 40 THEN 3 WHEN heat_index_avg > 35 THEN 2 WHEN heat_index_avg > 30 THEN 1 ELSE 0 END) * 0.18::DOUBLE
           + (CASE WHEN temp_avg < 0 THEN 3 WHEN temp_avg < 5 THEN 2 WHEN temp_avg < 10 THEN 1 ELSE 0 END) * 0.08::DOUBLE
           + (CASE WHEN humidity_avg < 20 OR humidity_avg > 90 THEN 3 WHEN humidity_avg < 30 OR humidity_avg > 80 THEN 2
                   WHEN humidity_avg < 40 OR humidity_avg > 70 THEN 1 ELSE 0 END) * 0.08::DOUBLE
           + (CASE WHEN noise_avg > 70 THEN 3 WHEN noise_avg > 65 THEN 2 WHEN noise_avg > 55 THEN 1 ELSE 0 END) * 0.09::DOUBLE AS exposure
    FROM rollup r
    LEFT JOIN unit_registry g ON g.unit_code = r.unit_code
    LEFT JOIN air a ON a.district = g.district AND a.year = r.year AND a.month = r.month
), carry_rank AS (
    SELECT *, row_number() OVER (PARTITION BY unit_code ORDER BY year, month) AS pos,
           (hospitals IS NOT NULL OR park_area IS NOT NULL OR smoke_free_zones IS NOT NULL) AS has_any
    FROM exposed
), carry_donor AS (
    SELECT *, first_value(CASE WHEN has_any THEN pos END IGNORE NULLS)
               OVER (PARTITION BY unit_code ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS donor
    FROM carry_rank
), carried AS (
    SELECT c.* EXCLUDE (hospitals, park_area, smoke_free_zones, pos, has_any, donor),
           CASE WHEN c.has_any THEN c.hospitals ELSE d.hospitals END AS hospitals,
           CASE WHEN c.has_any THEN c.park_area ELSE d.park_area END AS park_area,
           CASE WHEN c.has_any THEN c.smoke_free_zones ELSE d.smoke_free_zones END AS smoke_free_zones
    FROM carry_donor c
    LEFT JOIN carry_rank d ON d.unit_code = c.unit_code AND d.pos = c.donor
)
SELECT unit_code, year, month, hospitals, park_area, smoke_free_zones FROM carried
