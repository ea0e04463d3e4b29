-- Per month, the items that lack a dimension row, a payment or a review.
WITH flagged AS (
    SELECT *, unknown_customer OR unknown_seller OR unknown_product AS unmatched FROM matched_sales
)
SELECT partition_year_month AS year_month, count(*) AS item_count,
    count(*) FILTER (unknown_customer) AS unknown_customers,
    count(*) FILTER (unknown_seller) AS unknown_sellers,
    count(*) FILTER (unknown_product) AS unknown_products,
    count(*) FILTER (total_payment_value IS NULL) AS unpaid_items,
    count(*) FILTER (review_score = 0) AS unreviewed_items,
    avg(unmatched::INTEGER) AS unmatched_share,
    coalesce(sum(total_item_value) FILTER (unmatched), 0)::DOUBLE AS unmatched_value
FROM flagged
GROUP BY ALL
