-- Static risk score of every unit from its scaled features, graded by quartiles.
WITH parsed AS (
    SELECT payload_id, body FROM air_payloads
    WHERE json_valid(body) AND json_type(json_extract(body, '$.response.body.items')) = 'ARRAY'
), items AS (
    SELECT payload_id, json_extract_string(body, '$.response.header.resultCode') AS result_code,
           unnest(from_json(json_extract(body, '$.response.body.items'),
                  '[{"stationName": "VARCHAR", "dataTime": "VARCHAR", "pm25Value": "VARCHAR", "pm10Value": "VARCHAR", "no2Value": "VARCHAR", "o3Value": "VARCHAR"}]')) AS it
    FROM parsed
), flat AS (
    SELECT payload_id, result_code, it.stationName AS station, it.dataTime AS data_time,
           CASE WHEN regexp_full_match(trim(it.pm25Value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(it.pm25Value) AS DOUBLE) END AS pm25,
           CASE WHEN regexp_full_match(trim(it.pm10Value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(it.pm10Value) AS DOUBLE) END AS pm10,
           CASE WHEN regexp_full_match(trim(it.no2Value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(it.no2Value) AS DOUBLE) END AS no2,
           CASE WHEN regexp_full_match(trim(it.o3Value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(it.o3Value) AS DOUBLE) END AS o3
    FROM items
), district_air AS (
    SELECT NULLIF(regexp_extract(station, '([^\s\p{Z}]+구)', 1), '') AS district, pm25, pm10
    FROM flat WHERE result_code = '00'
), air AS (
    SELECT district, avg(pm25) AS pm25, avg(pm10) AS pm10 FROM district_air WHERE district IS NOT NULL GROUP BY district
), hosp AS (
    SELECT district, unit, count(DISTINCT hospital_id) AS hospitals
    FROM (SELECT hospital_id,
                 NULLIF(regexp_extract(road_address, '서울특별시 ([^\s\p{Z}]+구)', 1), '') AS district,
                 NULLIF(regexp_extract(road_address, '\(([가-힣]+동)\)', 1), '') AS unit
          FROM hospitals WHERE status = '영업/정상')
    WHERE district IS NOT NULL AND unit IS NOT NULL
    GROUP BY district, unit
), zones AS (
    SELECT district, count(DISTINCT zone_id) AS smoke_free_zones FROM smoke_free_zones GROUP BY district
), park AS (
    SELECT district,
           sum(TRY_CAST(CASE WHEN regexp_full_match(regexp_extract(area_text, '([\d.]+)', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                             THEN regexp_extract(area_text, '([\d.]+)', 1) END AS DOUBLE)) AS park_area
    FROM parks GROUP BY district
), cases AS (
    SELECT district, patients FROM disease_report WHERE province = '서울' AND district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY row_no) = 1
), spine AS (
    SELECT DISTINCT district, unit FROM unit_registry
), features AS (
    SELECT s.district, s.unit,
           coalesce(CAST(h.hospitals AS DOUBLE), 0.0) AS hospitals,
           coalesce(CAST(z.smoke_free_zones AS DOUBLE), 0.0) AS smoke_free_zones,
           coalesce(p.park_area, 0.0) AS park_area,
           coalesce(a.pm25, 0.0) AS pm25, coalesce(a.pm10, 0.0) AS pm10,
           coalesce(CAST(c.patients AS DOUBLE), 0.0) AS patients
    FROM spine s
    LEFT JOIN hosp h ON h.district = s.district AND h.unit = s.unit
    LEFT JOIN zones z ON z.district = s.district
    LEFT JOIN park p ON p.district = s.district
    LEFT JOIN air a ON a.district = s.district
    LEFT JOIN cases c ON c.district = s.district
), bounds AS (
    SELECT min(pm25) AS pm25_min, max(pm25) AS pm25_max, min(pm10) AS pm10_min, max(pm10) AS pm10_max, min(patients) AS patients_min, max(patients) AS patients_max, min(hospitals) AS hospitals_min, max(hospitals) AS hospitals_max, min(smoke_free_zones) AS smoke_free_zones_min, max(smoke_free_zones) AS smoke_free_zones_max, min(park_area) AS park_area_min, max(park_area) AS park_area_max FROM features
), scaled AS (
    SELECT f.district, f.unit, CASE WHEN b.pm25_max = b.pm25_min THEN 0.0 ELSE (pm25 - b.pm25_min) / (b.pm25_max - b.pm25_min) * 100.0::DOUBLE END AS pm25_scaled, CASE WHEN b.pm10_max = b.pm10_min THEN 0.0 ELSE (pm10 - b.pm10_min) / (b.pm10_max - b.pm10_min) * 100.0::DOUBLE END AS pm10_scaled, CASE WHEN b.patients_max = b.patients_min THEN 0.0 ELSE (patients - b.patients_min) / (b.patients_max - b.patients_min) * 100.0::DOUBLE END AS patients_scaled, CASE WHEN b.hospitals_max = b.hospitals_min THEN 0.0 ELSE (hospitals - b.hospitals_min) / (b.hospitals_max - b.hospitals_min) * 100.0::DOUBLE END AS hospitals_scaled, CASE WHEN b.smoke_free_zones_max = b.smoke_free_zones_min THEN 0.0 ELSE (smoke_free_zones - b.smoke_free_zones_min) / (b.smoke_free_zones_max - b.smoke_free_zones_min) * 100.0::DOUBLE END AS smoke_free_zones_scaled, CASE WHEN b.park_area_max = b.park_area_min THEN 0.0 ELSE (park_area - b.park_area_min) / (b.park_area_max - b.park_area_min) * 100.0::DOUBLE END AS park_area_scaled
    FROM features f CROSS JOIN bounds b
), risk AS (
    SELECT *, 0.30::DOUBLE * pm25_scaled + 0.15::DOUBLE * pm10_scaled + 0.25::DOUBLE * patients_scaled
              + 0.20::DOUBLE * (100.0::DOUBLE - hospitals_scaled) + 0.05::DOUBLE * (100.0::DOUBLE - smoke_free_zones_scaled)
              + 0.05::DOUBLE * (100.0::DOUBLE - park_area_scaled) AS risk
    FROM scaled
), quartiles AS (
    SELECT quantile_cont(risk, 0.25) AS q1, quantile_cont(risk, 0.5) AS q2, quantile_cont(risk, 0.75) AS q3 FROM risk
), grades AS (
    SELECT r.*, CASE WHEN r.risk < q.q1 THEN 0 WHEN r.risk < q.q2 THEN 1 WHEN r.risk < q.q3 THEN 2 ELSE 3 END AS grade
    FROM risk r CROSS JOIN quartiles q
)
SELECT * FROM grades
