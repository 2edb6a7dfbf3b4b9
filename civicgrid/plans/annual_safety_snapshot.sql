-- Non-zero mean of each unit's 2024 safety rows; names and grade from its first month.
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
), safety_long AS (
        SELECT district, 2017 AS year, score_2017 AS score, grade_2017 AS grade FROM safety_annual
        UNION ALL
        SELECT district, 2018 AS year, score_2018 AS score, grade_2018 AS grade FROM safety_annual
        UNION ALL
        SELECT district, 2019 AS year, score_2019 AS score, grade_2019 AS grade FROM safety_annual
        UNION ALL
        SELECT district, 2020 AS year, score_2020 AS score, grade_2020 AS grade FROM safety_annual
        UNION ALL
        SELECT district, 2021 AS year, score_2021 AS score, grade_2021 AS grade FROM safety_annual
        UNION ALL
        SELECT district, 2022 AS year, score_2022 AS score, grade_2022 AS grade FROM safety_annual
        UNION ALL
        SELECT district, 2023 AS year, score_2023 AS score, grade_2023 AS grade FROM safety_annual
        UNION ALL
        SELECT district, 2024 AS year, score_2024 AS score, grade_2024 AS grade FROM safety_annual
), safety AS (
    SELECT 'safety' AS layer, n.unit_code, coalesce(n.unit, '') AS unit, coalesce(n.district, '') AS district,
           CAST(y.year AS INTEGER) AS year, 1 AS month,
           coalesce(CAST(round_even(s.score, 0) AS INTEGER), 0) AS score, coalesce(s.grade, 3) AS grade
    FROM names n
    CROSS JOIN (SELECT range AS year FROM range(2017, 2025)) y
    LEFT JOIN safety_long s ON regexp_replace(s.district, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = coalesce(n.district, '') AND s.year = y.year
), s AS (
    SELECT * FROM conformed UNION ALL SELECT * FROM safety
), y AS (SELECT * FROM s WHERE layer = 'safety' AND year = 2024)
SELECT CAST(unit_code AS VARCHAR) AS code, coalesce(arg_min(unit, month), '') AS unit,
       coalesce(arg_min(district, month), '') AS district,
       CAST(coalesce(round_even(avg(score) FILTER (WHERE score <> 0), 0), 0) AS INTEGER) AS score,
       coalesce(arg_min(grade, month), 0) AS grade
FROM y GROUP BY unit_code
