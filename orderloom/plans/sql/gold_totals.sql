-- The sales fact by month, customer state, seller state and category family.
SELECT partition_year_month, c.state AS customer_state, s.state AS seller_state, category_family,
    count(*) AS item_count, sum(total_item_value)::DOUBLE AS total_value,
    count(*) FILTER (review_score > 0) AS reviewed_items, count(total_payment_value) AS paid_items
FROM exact_sales
LEFT JOIN dim_customer c USING (customer_id)
LEFT JOIN dim_seller s USING (seller_id)
LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
