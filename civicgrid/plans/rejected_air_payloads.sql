-- Stored air responses that are not JSON or carry no item list.
SELECT count(*) AS rejected
FROM air_payloads
WHERE NOT coalesce(json_valid(body), false)
   OR json_type(json_extract(body, '$.response.body.items')) IS DISTINCT FROM 'ARRAY'
