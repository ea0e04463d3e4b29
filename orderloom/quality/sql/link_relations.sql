-- The links between the datasets, and the set of values that each points into.
SELECT * FROM (
    VALUES ('items_orders', 'orders'), ('payments_orders', 'orders'), ('reviews_orders', 'orders'),
        ('orders_items', 'items'), ('items_products', 'products'), ('items_sellers', 'sellers'),
        ('orders_customers', 'customers'), ('products_categories', 'categories'),
        ('customers_geolocation', 'zips'), ('sellers_geolocation', 'zips')
) AS links (relation, parent)
