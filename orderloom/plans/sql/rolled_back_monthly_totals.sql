-- Monthly totals of the sales fact as it stood after the export of 2024-06-01.
WITH orders_then AS (
    SELECT * FROM typed_orders
    WHERE export_date <= DATE '2024-06-01'
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY export_date DESC, customer_id, order_status, purchased_at, approved_at,
            carrier_handoff, delivered_at
    ) = 1
), payments_then AS (
    SELECT * FROM typed_payments
    WHERE export_date <= DATE '2024-06-01'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, payment_sequential ORDER BY export_date DESC, payment_value
    ) = 1
), reviews_then AS (
    SELECT * FROM typed_reviews
    WHERE export_date <= DATE '2024-06-01'
    QUALIFY row_number() OVER (
        PARTITION BY review_id, order_id ORDER BY export_date DESC, review_score
    ) = 1
), paid AS (
    SELECT order_id, sum(payment_value) AS payment FROM payments_then GROUP BY order_id
), scored AS (
    SELECT order_id, avg(review_score) AS score FROM reviews_then GROUP BY order_id
)
SELECT strftime(purchased_at, '%Y-%m') AS partition_year_month, count(*) AS item_count,
    count(delivered_at) AS delivered_items, count(*) FILTER (score > 0) AS reviewed_items,
    count(payment) AS paid_items, sum(item_price + freight_cost)::DOUBLE AS total_value
FROM items_as_of_june
JOIN orders_then USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN scored USING (order_id)
GROUP BY ALL
