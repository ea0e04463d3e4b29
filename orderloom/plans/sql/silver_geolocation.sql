-- Each zip prefix's most sampled city and state, with the mean position of those samples.
SELECT zip_prefix, city, state, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM typed_points
GROUP BY zip_prefix, city, state
QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city, state) = 1
