-- Every value of every silver table as text. A row of weight 0 keeps an empty table's columns.
SELECT 'silver_categories' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_categories
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'silver_products' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_products
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'silver_orders' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_orders
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'silver_geolocation' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_geolocation
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'silver_order_items' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_order_items
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'silver_customers' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_customers
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'silver_sellers' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_sellers
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'silver_payments' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_payments
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'silver_reviews' AS table_name, * FROM (
    SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM silver_reviews
    UNION ALL BY NAME SELECT 0 AS weight
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
