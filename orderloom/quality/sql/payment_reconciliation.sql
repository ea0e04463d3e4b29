-- What each order's items cost against what was paid for it.
WITH entries AS (
    SELECT order_id, false AS is_payment, item_price + freight_cost AS amount FROM current_items
    UNION ALL SELECT order_id, true, payment_value FROM current_payments
), totals AS (
    SELECT order_id, sum(amount) FILTER (NOT is_payment) AS owed,
        sum(amount) FILTER (is_payment) AS paid, bool_and(is_payment) AS only_payments,
        bool_and(NOT is_payment) AS only_items, count(amount) < count(*) AS has_gaps
    FROM entries
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, owed::DOUBLE AS item_total, paid::DOUBLE AS payment_total,
    (paid - owed)::DOUBLE AS difference,
    CASE WHEN only_payments THEN 'no_items' WHEN only_items THEN 'no_payments'
        WHEN has_gaps THEN 'incomplete' WHEN paid = owed THEN 'matched'
        WHEN paid > owed THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM totals
