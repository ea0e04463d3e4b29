-- The total and the number of each order's payments.
SELECT order_id, sum(payment_value)::DOUBLE AS total_payment_value,
    count(payment_sequential) AS payment_installments_count
FROM current_payments
GROUP BY order_id
