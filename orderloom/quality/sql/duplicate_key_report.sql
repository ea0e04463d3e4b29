-- Repeated, changed and conflicting keys per dataset. Keys and rows are compared by their hashes.
WITH sent (dataset, row_key, content, export_date) AS (
    SELECT 'raw_orders', hash(order_id), hash(*COLUMNS(* EXCLUDE (export_date))), export_date
    FROM typed_orders
    UNION ALL SELECT 'raw_order_items', hash(order_id, order_item_id),
        hash(*COLUMNS(* EXCLUDE (export_date))), export_date FROM typed_items
    UNION ALL SELECT 'raw_order_payments', hash(order_id, payment_sequential),
        hash(*COLUMNS(* EXCLUDE (export_date))), export_date FROM typed_payments
    UNION ALL SELECT 'raw_order_reviews', hash(review_id, order_id),
        hash(*COLUMNS(* EXCLUDE (export_date))), export_date FROM typed_reviews
    UNION ALL SELECT 'raw_customers', hash(customer_id),
        hash(*COLUMNS(* EXCLUDE (export_date))), export_date FROM typed_customers
    UNION ALL SELECT 'raw_sellers', hash(seller_id),
        hash(*COLUMNS(* EXCLUDE (export_date))), export_date FROM typed_sellers
    UNION ALL SELECT 'raw_products', hash(product_id),
        hash(*COLUMNS(* EXCLUDE (export_date))), export_date FROM typed_products
    UNION ALL SELECT 'raw_category_translation', hash(source_category),
        hash(*COLUMNS(* EXCLUDE (export_date))), export_date FROM typed_categories
), dated AS (
    SELECT *, export_date = max(export_date) OVER (PARTITION BY dataset, row_key) AS is_latest
    FROM sent
), per_key AS (
    SELECT dataset, count(*) AS copies, count(DISTINCT content) AS variants,
        count(DISTINCT content) FILTER (is_latest) AS rivals
    FROM dated
    GROUP BY dataset, row_key
), listed (dataset) AS (
    VALUES ('raw_orders'), ('raw_order_items'), ('raw_order_payments'), ('raw_order_reviews'),
        ('raw_customers'), ('raw_sellers'), ('raw_products'), ('raw_category_translation')
)
SELECT dataset, coalesce(sum(copies), 0)::BIGINT AS raw_rows, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS changed_keys,
    count(*) FILTER (rivals > 1) AS conflicting_keys
FROM listed LEFT JOIN per_key USING (dataset)
GROUP BY dataset
