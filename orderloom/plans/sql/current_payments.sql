-- Each payment's current version, with its exact amount.
SELECT * EXCLUDE (export_date) FROM typed_payments
QUALIFY row_number() OVER (
    PARTITION BY order_id, payment_sequential ORDER BY export_date DESC, payment_value
) = 1
