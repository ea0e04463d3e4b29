-- The fact rows that differ from those after the export of 2024-10-01. Exports never delete a row.
WITH compared AS (
    SELECT b.order_id, b.order_item_id, a.order_id IS NULL AS is_new, concat_ws(',',
        if(a.product_id IS DISTINCT FROM b.product_id, 'product_id', NULL),
        if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
        if(a.seller_id IS DISTINCT FROM b.seller_id, 'seller_id', NULL),
        if(a.order_status IS DISTINCT FROM b.order_status, 'order_status', NULL),
        if(a.purchased_at IS DISTINCT FROM b.purchased_at, 'purchased_at', NULL),
        if(a.purchase_date IS DISTINCT FROM b.purchase_date, 'purchase_date', NULL),
        if(a.approved_at IS DISTINCT FROM b.approved_at, 'approved_at', NULL),
        if(a.carrier_handoff IS DISTINCT FROM b.carrier_handoff, 'carrier_handoff', NULL),
        if(a.delivered_at IS DISTINCT FROM b.delivered_at, 'delivered_at', NULL),
        if(a.est_delivery_date IS DISTINCT FROM b.est_delivery_date, 'est_delivery_date', NULL),
        if(a.item_price IS DISTINCT FROM b.item_price, 'item_price', NULL),
        if(a.freight_cost IS DISTINCT FROM b.freight_cost, 'freight_cost', NULL),
        if(a.total_item_value IS DISTINCT FROM b.total_item_value, 'total_item_value', NULL),
        if(a.review_score IS DISTINCT FROM b.review_score, 'review_score', NULL),
        if(a.total_payment_value IS DISTINCT FROM b.total_payment_value,
            'total_payment_value', NULL),
        if(a.partition_year_month IS DISTINCT FROM b.partition_year_month,
            'partition_year_month', NULL)
    ) AS changed
    FROM exact_sales b LEFT JOIN sales_as_of_october a
        ON a.order_id = b.order_id AND a.order_item_id IS NOT DISTINCT FROM b.order_item_id
)
SELECT order_id, order_item_id, if(is_new, 'inserted', 'updated') AS change,
    if(is_new, NULL, changed) AS changed_columns
FROM compared
WHERE is_new OR changed <> ''
