-- Distinct smoke-free zones per district value as registered.
SELECT district, count(DISTINCT zone_id) AS zones
FROM smoke_free_zones
WHERE district IS NOT NULL
GROUP BY district
