-- The item-grain sales fact.
SELECT order_id, order_item_id, product_id, customer_id, seller_id, order_status, purchased_at,
    purchase_date, approved_at, carrier_handoff, delivered_at, est_delivery_date,
    item_price::DOUBLE AS item_price, freight_cost::DOUBLE AS freight_cost,
    total_item_value::DOUBLE AS total_item_value, review_score,
    total_payment_value::DOUBLE AS total_payment_value, partition_year_month
FROM exact_sales
