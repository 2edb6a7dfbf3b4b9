-- Heat, cold, humidity and noise risk flags of every hourly reading (null counts as 0).
WITH r AS (SELECT *, CASE WHEN temp < 27 THEN temp WHEN temp >= 27 THEN -8.78469475556::DOUBLE * 1.0 * 1.0 + 1.61139411::DOUBLE * temp * 1.0 + 2.33854883889::DOUBLE * 1.0 * humidity + -0.14611605::DOUBLE * temp * humidity + -0.012308094::DOUBLE * (temp * temp) * 1.0 + -0.0164248277778::DOUBLE * 1.0 * (humidity * humidity) + 0.002211732::DOUBLE * (temp * temp) * humidity + 0.00072546::DOUBLE * temp * (humidity * humidity) + -0.000003582::DOUBLE * (temp * temp) * (humidity * humidity) END AS heat_index FROM risk_readings)
SELECT ts_text, district_en, unit_en,
       CASE WHEN heat_index > 35 THEN 1 ELSE 0 END AS high_temp,
       CASE WHEN temp < 5 THEN 1 ELSE 0 END AS low_temp,
       CASE WHEN humidity < 30 OR humidity > 80 THEN 1 ELSE 0 END AS humidity_risk,
       CASE WHEN noise > 55 THEN 1 ELSE 0 END AS noise_risk
FROM r
