-- Latest safety grade by fixed cuts, change since 2022, trend label and rank per district.
WITH long AS (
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
), per AS (
    SELECT district,
           max(score) FILTER (WHERE year = 2024) AS score,
           max(score) FILTER (WHERE year = 2022) AS base
    FROM long GROUP BY district
), scored AS (
    SELECT district, score,
           CASE WHEN score >= 75 THEN 1 WHEN score >= 63 THEN 2 WHEN score >= 50 THEN 3
                WHEN score >= 38 THEN 4 ELSE 5 END AS grade,
           round_even(score - base, 1) AS change
    FROM per WHERE score IS NOT NULL
)
SELECT district, score, grade, change,
       CASE WHEN change > 3.0 THEN 'up' WHEN change < -3.0 THEN 'down'
            WHEN change IS NOT NULL THEN 'flat' END AS trend,
       rank() OVER (ORDER BY score DESC) AS rank
FROM scored
