-- Score table rows of the four delivered layers (no safety).
WITH delivered AS (
    SELECT record_no, layer,
           CASE WHEN unit_code BETWEEN 10000000 AND 99999999 THEN unit_code * 100 ELSE unit_code END AS unit_code,
           unit, district, year, month, score, grade
    FROM layer_scores
    WHERE layer IN ('health', 'comfort', 'expenses', 'hvac')
), names AS (
    SELECT unit_code, unit, district FROM delivered WHERE layer = 'health'
    QUALIFY row_number() OVER (PARTITION BY unit_code ORDER BY record_no) = 1
), latest AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY layer, unit_code, year, month ORDER BY record_no DESC) = 1
), conformed AS (
    SELECT l.layer, l.unit_code,
           coalesce(CASE WHEN l.layer = 'expenses' THEN n.unit ELSE l.unit END, '') AS unit,
           coalesce(CASE WHEN l.layer = 'expenses' THEN n.district ELSE l.district END, '') AS district,
           l.year, l.month,
           coalesce(CASE WHEN l.layer = 'health' THEN CAST(trunc(l.score) AS INTEGER)
                         ELSE CAST(round_even(l.score, 0) AS INTEGER) END, 0) AS score,
           coalesce(l.grade, 3) AS grade
    FROM latest l LEFT JOIN names n ON n.unit_code = l.unit_code
)
SELECT * FROM conformed
