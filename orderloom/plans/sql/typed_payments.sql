-- Every exported payment row, typed.
SELECT order_id, as_int(payment_sequential) AS payment_sequential,
    as_money(payment_value) AS payment_value, export_date
FROM raw_order_payments
