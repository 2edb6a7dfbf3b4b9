-- Mean PM per district named in station names of successful responses.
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
)
SELECT district, avg(pm25) AS pm25, avg(pm10) AS pm10, count(*) AS items
FROM district_air WHERE district IS NOT NULL GROUP BY district
