-- Wide annual district safety table as one row per district and year.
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
