-- Park area per district from the first run of digits and dots in the area text.
WITH parks_area AS (
    SELECT district,
           TRY_CAST(CASE WHEN regexp_full_match(regexp_extract(area_text, '([\d.]+)', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                         THEN regexp_extract(area_text, '([\d.]+)', 1) END AS DOUBLE) AS area
    FROM parks
    WHERE district LIKE '%구%'
)
SELECT district, coalesce(sum(area), 0.0) AS park_area, count(*) AS parks
FROM parks_area
GROUP BY district
