-- How often the zip prefix lookup misses or changes a party's own address.
WITH parties (party_type, zip_prefix, own_city, own_state) AS (
    SELECT 'customer', customer_zip_prefix, customer_city, customer_state FROM silver_customers
    UNION ALL SELECT 'seller', seller_zip_prefix, seller_city, seller_state FROM silver_sellers
)
SELECT party_type, own_state, count(*) AS record_count,
    count(*) - count(g.zip_prefix) AS unmatched_count,
    count(*) FILTER (own_city <> city) AS city_overrides,
    count(*) FILTER (own_state <> state) AS state_overrides
FROM parties p LEFT JOIN silver_geolocation g ON g.zip_prefix = p.zip_prefix
GROUP BY ALL
