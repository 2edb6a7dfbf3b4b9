-- Registry unit code of each romanised (district, unit) pair in the readings.
WITH district_keys AS (
    SELECT dkey, min(district) AS district
    FROM (SELECT DISTINCT district, regexp_replace(lower(regexp_replace(district_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS dkey FROM unit_registry)
    GROUP BY dkey HAVING count(*) = 1
), unit_keys AS (
    SELECT district, regexp_replace(lower(regexp_replace(unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS ukey, count(*) AS matches, min(unit_code) AS code, min(unit) AS unit
    FROM unit_registry WHERE unit_en IS NOT NULL
    GROUP BY 1, 2
), pairs AS (
    SELECT DISTINCT district_en, unit_en FROM risk_readings WHERE unit_en IS NOT NULL
)
SELECT p.district_en, p.unit_en, d.district,
       CASE WHEN u.matches = 1 THEN u.code END AS unit_code,
       CASE WHEN u.matches = 1 THEN u.unit END AS unit
FROM pairs p
LEFT JOIN district_keys d ON d.dkey = regexp_replace(lower(regexp_replace(p.district_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g')
LEFT JOIN unit_keys u ON u.district = d.district AND u.ukey = regexp_replace(lower(regexp_replace(p.unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g')
