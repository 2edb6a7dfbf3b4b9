-- What each delivery batch did to each layer: rows compared with the record before them that has the same key.
WITH loaded AS (
    SELECT batch_id, record_no, layer, year, month,
           coalesce(layer IN ('health', 'comfort', 'expenses', 'hvac'), false) AS known,
           CASE WHEN unit_code BETWEEN 10000000 AND 99999999 THEN unit_code * 100 ELSE unit_code END AS unit_code,
           coalesce(CASE WHEN layer = 'health' THEN CAST(trunc(score) AS INTEGER)
                         ELSE CAST(round_even(score, 0) AS INTEGER) END, 0) AS score,
           coalesce(grade, 3) AS grade
    FROM layer_scores
), compared AS (
    SELECT *, lag(score) OVER k AS score_before, lag(grade) OVER k AS grade_before, lead(score) OVER k AS score_after
    FROM loaded
    WINDOW k AS (PARTITION BY layer, unit_code, year, month ORDER BY record_no)
)
SELECT batch_id, layer, count(*) AS received,
       count(*) FILTER (known AND score_before IS NULL) AS inserted,
       count(*) FILTER (known AND (score_before <> score OR grade_before <> grade)) AS changed,
       count(*) FILTER (known AND score_before = score AND grade_before = grade) AS unchanged,
       count(*) FILTER (NOT known) AS rejected,
       count(*) FILTER (known AND score_after IS NULL) AS current
FROM compared
GROUP BY batch_id, layer
