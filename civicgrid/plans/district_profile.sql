-- Facility, air and disease figures by district name, with the sources that lack the name.
WITH hospital AS (
    SELECT regexp_extract(road_address, '서울특별시 ([^\s\p{Z}]+구)', 1) AS district,
           count(DISTINCT hospital_id) AS hospitals
    FROM hospitals
    WHERE status = '영업/정상'
      AND regexp_extract(road_address, '서울특별시 ([^\s\p{Z}]+구)', 1) <> ''
      AND regexp_extract(road_address, '\(([가-힣]+동)\)', 1) <> ''
    GROUP BY 1
), zone AS (
    SELECT district, count(DISTINCT zone_id) AS zones FROM smoke_free_zones WHERE district IS NOT NULL GROUP BY 1
), park AS (
    SELECT district, sum(TRY_CAST(CASE WHEN regexp_full_match(regexp_extract(area_text, '([\d.]+)', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                       THEN regexp_extract(area_text, '([\d.]+)', 1) END AS DOUBLE)) AS park_area
    FROM parks WHERE district LIKE '%구%' GROUP BY 1
), items AS (
    SELECT unnest(from_json(json_extract(body, '$.response.body.items'),
                  '[{"stationName": "VARCHAR", "pm25Value": "VARCHAR", "pm10Value": "VARCHAR"}]')) AS it
    FROM air_payloads
    WHERE json_valid(body) AND json_type(json_extract(body, '$.response.body.items')) = 'ARRAY'
      AND json_extract_string(body, '$.response.header.resultCode') = '00'
), air AS (
    SELECT regexp_extract(it.stationName, '([^\s\p{Z}]+구)', 1) AS district,
           avg(CASE WHEN regexp_full_match(trim(it.pm25Value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(it.pm25Value) AS DOUBLE) END) AS pm25,
           avg(CASE WHEN regexp_full_match(trim(it.pm10Value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(it.pm10Value) AS DOUBLE) END) AS pm10
    FROM items WHERE regexp_extract(it.stationName, '([^\s\p{Z}]+구)', 1) <> '' GROUP BY 1
), disease AS (
    SELECT district, arg_min(struct_pack(p := patients), row_no).p AS patients
    FROM disease_report WHERE province = '서울' AND district IS NOT NULL GROUP BY 1
), names AS (
    SELECT district FROM hospital UNION SELECT district FROM zone UNION SELECT district FROM park
    UNION SELECT district FROM air UNION SELECT district FROM disease
)
SELECT n.district, coalesce(h.hospitals, 0) AS hospitals, coalesce(z.zones, 0) AS smoke_free_zones,
       coalesce(p.park_area, 0.0) AS park_area, coalesce(a.pm25, 0.0) AS pm25, coalesce(a.pm10, 0.0) AS pm10,
       coalesce(d.patients, 0) AS patients,
       list_filter([CASE WHEN h.district IS NULL THEN 'hospitals' END, CASE WHEN z.district IS NULL THEN 'smoke_free_zones' END,
                    CASE WHEN p.district IS NULL THEN 'parks' END, CASE WHEN a.district IS NULL THEN 'air' END,
                    CASE WHEN d.district IS NULL THEN 'disease' END], lambda x: x IS NOT NULL) AS missing
FROM names n LEFT JOIN hospital h USING (district) LEFT JOIN zone z USING (district) LEFT JOIN park p USING (district)
     LEFT JOIN air a USING (district) LEFT JOIN disease d USING (district)
WHERE regexp_full_match(regexp_replace(n.district, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[가-힣]{1,4}구')
