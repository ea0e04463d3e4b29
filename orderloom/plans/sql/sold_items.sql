-- Current items with their current order, with exact amounts.
SELECT *, purchased_at::DATE AS purchase_date, item_price + freight_cost AS total_item_value,
    strftime(purchased_at, '%Y-%m') AS partition_year_month
FROM current_items JOIN silver_orders USING (order_id)
