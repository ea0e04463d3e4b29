-- The values that exist in each parent.
SELECT 'orders' AS parent, order_id AS target FROM raw_orders
UNION SELECT 'items', order_id FROM raw_order_items
UNION SELECT 'products', product_id FROM raw_products
UNION SELECT 'sellers', seller_id FROM raw_sellers
UNION SELECT 'customers', customer_id FROM raw_customers
UNION SELECT 'categories', source_category FROM typed_categories
UNION SELECT 'zips', zip_prefix FROM typed_points
