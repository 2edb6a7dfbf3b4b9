-- Widened unit codes with the district of their 5-digit prefix and registry membership.
WITH codes AS (
    SELECT DISTINCT unit_code FROM layer_scores
), widened AS (
    SELECT unit_code,
           CASE WHEN unit_code BETWEEN 10000000 AND 99999999 THEN unit_code * 100 ELSE unit_code END AS widened_code
    FROM codes
), prefixes AS (
    SELECT substr(CAST(unit_code AS VARCHAR), 1, 5) AS prefix, min(district) AS district
    FROM unit_registry GROUP BY 1
)
SELECT w.unit_code, w.widened_code, p.district,
       EXISTS (SELECT 1 FROM unit_registry r WHERE r.unit_code = w.widened_code) AS in_registry
FROM widened w
LEFT JOIN prefixes p ON substr(CAST(w.widened_code AS VARCHAR), 1, 5) = p.prefix
