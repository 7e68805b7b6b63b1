WITH points AS (
    SELECT *, regexp_replace(geolocation_zip_code_prefix, '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g') AS bare
    FROM (SELECT DISTINCT * FROM geolocation)
)
SELECT if(length(bare) < 5, lpad(bare, 5, '0'), bare) AS zip_prefix, count(*) AS point_count,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM points
GROUP BY zip_prefix
