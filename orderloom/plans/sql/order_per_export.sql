-- The winning row of each identified order within each export.
SELECT * FROM typed_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, export_date
    ORDER BY customer_id, order_status, purchased_at, approved_at, carrier_handoff, delivered_at,
        est_delivery_date
) = 1
