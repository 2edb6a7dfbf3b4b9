-- Whether each registered district value is 1-4 Hangul syllables plus 구 after trimming.
WITH names AS (
    SELECT district FROM smoke_free_zones
    UNION
    SELECT district FROM parks
)
SELECT district,
       coalesce(regexp_full_match(regexp_replace(district, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[가-힣]{1,4}구'), false) AS valid
FROM names
