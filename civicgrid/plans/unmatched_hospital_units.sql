-- Units named by open hospitals' road addresses that the registry lacks.
WITH parsed AS (
    SELECT NULLIF(regexp_extract(road_address, '서울특별시 ([^\s\p{Z}]+구)', 1), '') AS district,
           NULLIF(regexp_extract(road_address, '\(([가-힣]+동)\)', 1), '') AS unit
    FROM hospitals
    WHERE status = '영업/정상'
)
SELECT p.district, p.unit, count(*) AS hospitals
FROM parsed p
WHERE p.district IS NOT NULL AND p.unit IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM unit_registry r WHERE r.district = p.district AND r.unit = p.unit)
GROUP BY p.district, p.unit
