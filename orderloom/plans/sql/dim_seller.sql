-- Sellers, placed by their zip prefix where it is known.
SELECT seller_id, seller_zip_prefix AS zip_prefix,
    coalesce(g.city, seller_city) AS city, coalesce(g.state, seller_state) AS state,
    latitude, longitude
FROM silver_sellers LEFT JOIN silver_geolocation g ON g.zip_prefix = seller_zip_prefix
