-- Each order with the address that its customer had when the order was first exported.
WITH arrivals AS (
    SELECT order_id, min(export_date) AS first_export FROM raw_orders GROUP BY ALL
), addresses AS (
    SELECT *, (customer_zip_prefix, customer_city, customer_state) AS address,
        min(export_date) OVER (PARTITION BY customer_id) AS first_known
    FROM typed_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, export_date
        ORDER BY customer_unique_id, customer_zip_prefix, customer_city, customer_state
    ) = 1
), chosen AS (
    SELECT order_id, o.customer_id, first_export, a.* EXCLUDE (customer_id)
    FROM silver_orders o JOIN arrivals USING (order_id)
    LEFT JOIN addresses a
        ON a.customer_id = o.customer_id AND export_date <= greatest(first_export, first_known)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_date DESC) = 1
)
SELECT order_id, customer_id, first_export, customer_zip_prefix, customer_city, customer_state,
    if(export_date IS NULL, NULL, EXISTS (
        SELECT 1 FROM addresses later
        WHERE later.customer_id = chosen.customer_id AND later.export_date > chosen.export_date
            AND later.address IS DISTINCT FROM chosen.address
    )) AS moved_since
FROM chosen
