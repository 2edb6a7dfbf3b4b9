-- Distinct (district, unit) pairs of the registry, the pairs its three-part names parse to.
SELECT DISTINCT district, unit FROM unit_registry
