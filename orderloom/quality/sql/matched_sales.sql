-- The sales fact with a flag for each dimension that lacks the row's id.
SELECT f.*, c.customer_id IS NULL AS unknown_customer, s.seller_id IS NULL AS unknown_seller,
    p.product_id IS NULL AS unknown_product
FROM exact_sales f
LEFT JOIN silver_customers c ON c.customer_id = f.customer_id
LEFT JOIN silver_sellers s ON s.seller_id = f.seller_id
LEFT JOIN current_products p ON p.product_id = f.product_id
