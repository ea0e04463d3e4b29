-- For each customer zip prefix, the sellers within 100 km and the distance to the nearest.
WITH areas AS (
    SELECT zip_prefix, radians(latitude) AS lat, radians(longitude) AS lng,
        count(*) AS customer_count
    FROM dim_customer
    WHERE customer_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
), shops AS (
    SELECT radians(latitude) AS shop_lat, radians(longitude) AS shop_lng
    FROM dim_seller
    WHERE seller_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
), distances AS (
    SELECT zip_prefix, customer_count, 2 * 6371 * asin(sqrt(
        sin((shop_lat - lat) / 2) ** 2 + cos(lat) * cos(shop_lat) * sin((shop_lng - lng) / 2) ** 2
    )) AS km
    FROM areas LEFT JOIN shops ON true
)
SELECT zip_prefix, customer_count, count(*) FILTER (km <= 100) AS nearby_sellers,
    min(km) AS nearest_seller_km
FROM distances
GROUP BY ALL
