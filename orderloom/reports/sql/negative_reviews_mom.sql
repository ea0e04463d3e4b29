-- Negatively reviewed items per category and month, against the last earlier month that had any.
SELECT english_category, year_month, count(*) AS negative_review_count,
    count(*) - lag(count(*)) OVER timeline AS mom_increase
FROM categorised_sales JOIN reviews_per_order USING (order_id)
WHERE year_month IS NOT NULL AND 0 < avg_review_score AND avg_review_score <= 2
GROUP BY english_category, year_month
WINDOW timeline AS (PARTITION BY english_category ORDER BY year_month)
