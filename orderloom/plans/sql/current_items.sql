-- Each item's current version, with exact amounts.
SELECT * EXCLUDE (export_date) FROM typed_items
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY export_date DESC, product_id, seller_id, item_price, freight_cost
) = 1
