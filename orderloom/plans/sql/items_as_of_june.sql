-- Each item's current version after the export of 2024-06-01.
SELECT * EXCLUDE (export_date) FROM typed_items
WHERE export_date <= DATE '2024-06-01'
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY export_date DESC, product_id, seller_id, item_price, freight_cost
) = 1
