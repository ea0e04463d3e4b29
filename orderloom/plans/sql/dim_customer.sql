-- Customers, placed by their zip prefix where it is known.
SELECT customer_id, customer_unique_id, customer_zip_prefix AS zip_prefix,
    coalesce(g.city, customer_city) AS city, coalesce(g.state, customer_state) AS state,
    latitude, longitude
FROM silver_customers LEFT JOIN silver_geolocation g ON g.zip_prefix = customer_zip_prefix
