-- Romanised pairs whose unit exists in the registry only outside the named district.
WITH district_keys AS (
    SELECT dkey, min(district) AS district
    FROM (SELECT DISTINCT district, regexp_replace(lower(regexp_replace(district_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS dkey FROM unit_registry)
    GROUP BY dkey HAVING count(*) = 1
), unit_keys AS (
    SELECT district, regexp_replace(lower(regexp_replace(unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS ukey, count(*) AS matches, min(unit_code) AS code, min(unit) AS unit
    FROM unit_registry WHERE unit_en IS NOT NULL
    GROUP BY 1, 2
), pairs AS (
    SELECT DISTINCT district_en, unit_en FROM risk_readings
), matched AS (
    SELECT p.district_en, p.unit_en, d.district AS named_district, r.district AS registry_district
    FROM pairs p
    LEFT JOIN district_keys d ON d.dkey = regexp_replace(lower(regexp_replace(p.district_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g')
    JOIN unit_registry r ON r.unit_en IS NOT NULL AND regexp_replace(lower(regexp_replace(r.unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') = regexp_replace(lower(regexp_replace(p.unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g')
)
SELECT district_en, unit_en, list_sort(list(DISTINCT registry_district)) AS registry_districts
FROM matched
GROUP BY district_en, unit_en
HAVING NOT bool_or(coalesce(registry_district = named_district, false))
