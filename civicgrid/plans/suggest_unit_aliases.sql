-- Name pairs of the readings that resolve to no unit, with the registry unit of the nearest name.
WITH registry AS (
    SELECT *, regexp_replace(lower(regexp_replace(district_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS dkey,
           regexp_replace(lower(regexp_replace(unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS ukey
    FROM unit_registry
), districts AS (
    SELECT dkey, min(district) AS home FROM registry GROUP BY dkey HAVING count(DISTINCT district) = 1
), pairs AS (
    SELECT district_en, unit_en, count(*) AS readings,
           regexp_replace(lower(regexp_replace(district_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS dkey,
           regexp_replace(lower(regexp_replace(unit_en, '\([^)]*\)', '', 'g')), '[^a-z0-9]', '', 'g') AS pkey
    FROM risk_readings WHERE unit_en IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT pairs.*, home FROM pairs LEFT JOIN districts USING (dkey)
), lost AS (
    SELECT * FROM placed p
    WHERE (SELECT count(*) FROM registry r WHERE r.district = p.home AND r.ukey = p.pkey) <> 1
)
SELECT lost.district_en, lost.unit_en, readings, unit_code, district, unit, levenshtein(pkey, ukey)::INT AS distance
FROM lost CROSS JOIN registry WHERE ukey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lost.district_en, lost.unit_en
                           ORDER BY levenshtein(pkey, ukey), coalesce(district <> home, true), unit_code) = 1
