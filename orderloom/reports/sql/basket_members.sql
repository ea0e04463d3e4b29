-- The distinct products of each order.
SELECT DISTINCT order_id, product_id FROM sold_items WHERE product_id IS NOT NULL
