-- Unit from each hospital's lot address; white space is any Unicode space.
SELECT hospital_id,
       NULLIF(regexp_extract(lot_address, '[가-힣]+구[\s\p{Z}]+([^\s\p{Z}]+동\d*가?)', 1), '') AS unit
FROM hospitals
