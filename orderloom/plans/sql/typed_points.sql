-- Every sampled point of a zip prefix, typed.
SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_prefix,
    as_number(geolocation_lat) AS latitude, as_number(geolocation_lng) AS longitude,
    upper(trim(geolocation_city, ' ')) AS city, upper(trim(geolocation_state, ' ')) AS state
FROM raw_geolocation
