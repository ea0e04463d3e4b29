-- Review scores by the days between promise and delivery.
SELECT (delivered_at::DATE - est_delivery_date::DATE)::INTEGER AS days_late,
    count(*) AS order_count,
    avg(r.avg_review_score) AS avg_review_score,
    count(*) FILTER (r.avg_review_score <= 2) AS negative_orders,
    negative_orders / order_count AS negative_share
FROM silver_orders JOIN reviews_per_order r USING (order_id)
WHERE days_late IS NOT NULL AND r.avg_review_score > 0
GROUP BY days_late
