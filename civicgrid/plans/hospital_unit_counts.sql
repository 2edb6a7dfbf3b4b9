-- Open hospitals per district and unit parsed from road addresses.
WITH parsed AS (
    SELECT hospital_id,
           NULLIF(regexp_extract(road_address, '서울특별시 ([^\s\p{Z}]+구)', 1), '') AS district,
           NULLIF(regexp_extract(road_address, '\(([가-힣]+동)\)', 1), '') AS unit
    FROM hospitals
    WHERE status = '영업/정상'
)
SELECT district, unit, count(DISTINCT hospital_id) AS hospitals
FROM parsed
WHERE district IS NOT NULL AND unit IS NOT NULL
GROUP BY district, unit
