-- Every exported item row, typed. The amounts are widened so that adding them cannot overflow.
SELECT order_id, as_int(order_item_id) AS order_item_id, product_id, seller_id,
    as_money(item_price)::DECIMAL(24, 2) AS item_price,
    as_money(freight_cost)::DECIMAL(24, 2) AS freight_cost,
    export_date
FROM raw_order_items
