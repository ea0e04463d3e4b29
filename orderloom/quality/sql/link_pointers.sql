-- The value with which each child row points to its parent, once per link.
WITH children (relation, pointer) AS (
    SELECT 'items_orders', order_id FROM current_items
    UNION ALL SELECT 'payments_orders', order_id FROM current_payments
    UNION ALL SELECT 'reviews_orders', order_id FROM silver_reviews
    UNION ALL SELECT 'orders_items', order_id FROM silver_orders
    UNION ALL SELECT 'items_products', product_id FROM current_items
    UNION ALL SELECT 'items_sellers', seller_id FROM current_items
    UNION ALL SELECT 'orders_customers', customer_id FROM silver_orders
    UNION ALL SELECT 'products_categories', source_category FROM current_products
    UNION ALL SELECT 'customers_geolocation', customer_zip_prefix FROM silver_customers
    UNION ALL SELECT 'sellers_geolocation', seller_zip_prefix FROM silver_sellers
)
SELECT * FROM children JOIN link_relations USING (relation)
