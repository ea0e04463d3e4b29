-- One row for every CSV value of every exported row, nulls included.
SELECT 'raw_orders' AS dataset, * FROM raw_orders
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_order_items', * FROM raw_order_items
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_order_payments', * FROM raw_order_payments
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_order_reviews', * FROM raw_order_reviews
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_customers', * FROM raw_customers
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_sellers', * FROM raw_sellers
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_products', * FROM raw_products
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_category_translation', * FROM raw_category_translation
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
UNION ALL SELECT 'raw_geolocation', * FROM raw_geolocation
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
