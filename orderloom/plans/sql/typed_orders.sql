-- Every exported order row, typed.
SELECT order_id, customer_id, upper(trim(order_status, ' ')) AS order_status,
    as_time(order_purchase_timestamp) AS purchased_at,
    as_time(order_approved_at) AS approved_at,
    as_time(order_delivered_carrier_date) AS carrier_handoff,
    as_time(order_delivered_customer_date) AS delivered_at,
    as_time(order_estimated_delivery_date) AS est_delivery_date,
    export_date
FROM raw_orders
