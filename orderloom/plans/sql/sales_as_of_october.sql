-- The sales fact as it stood after the export of 2024-10-01, with exact amounts.
WITH orders_then AS (
    SELECT * EXCLUDE (export_date) FROM order_per_export
    WHERE export_date <= DATE '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_date DESC) = 1
), items_then AS (
    SELECT * EXCLUDE (export_date) FROM typed_items
    WHERE export_date <= DATE '2024-10-01'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY export_date DESC, product_id, seller_id, item_price, freight_cost
    ) = 1
), payments_then AS (
    SELECT * FROM typed_payments
    WHERE export_date <= DATE '2024-10-01'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, payment_sequential ORDER BY export_date DESC, payment_value
    ) = 1
), reviews_then AS (
    SELECT * FROM typed_reviews
    WHERE export_date <= DATE '2024-10-01'
    QUALIFY row_number() OVER (
        PARTITION BY review_id, order_id ORDER BY export_date DESC, review_score
    ) = 1
), paid AS (
    SELECT order_id, sum(payment_value) AS total_payment_value FROM payments_then GROUP BY order_id
), scored AS (
    SELECT order_id, avg(review_score) AS score FROM reviews_then GROUP BY order_id
)
SELECT * EXCLUDE (score), purchased_at::DATE AS purchase_date, coalesce(score, 0) AS review_score,
    item_price + freight_cost AS total_item_value,
    strftime(purchased_at, '%Y-%m') AS partition_year_month
FROM items_then
JOIN orders_then USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN scored USING (order_id)
