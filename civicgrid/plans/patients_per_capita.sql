-- Patients per 100,000 residents per district from the two reports.
WITH cases AS (
    SELECT district, patients_1
    FROM disease_report
    WHERE province = '서울' AND district IS NOT NULL AND district <> '계'
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY row_no) = 1
), people AS (
    SELECT district, population
    FROM population_report
    WHERE unit = '소계' AND item = '계' AND district <> '합계'
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY row_no) = 1
)
SELECT c.district, c.patients_1 AS patients, p.population,
       CASE WHEN p.population <> 0 THEN c.patients_1 / p.population * 100000 END AS patient_rate
FROM cases c LEFT JOIN people p ON c.district = p.district
