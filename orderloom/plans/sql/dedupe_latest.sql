-- Each order's winning version with its export date.
SELECT * FROM typed_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY export_date DESC, customer_id, order_status, purchased_at, approved_at,
        carrier_handoff, delivered_at, est_delivery_date
) = 1
