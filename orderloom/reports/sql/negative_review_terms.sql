-- The words of more than five reviews of a category, with their odds of being in a negative one.
WITH latest AS (
    SELECT review_id, order_id, as_int(review_score) AS score, review_comment
    FROM raw_order_reviews
    QUALIFY row_number() OVER (
        PARTITION BY review_id, order_id ORDER BY export_date DESC, score, review_comment
    ) = 1
), judged AS (
    SELECT english_category, score <= 2 AS is_negative, list_distinct(list_transform(
        regexp_extract_all(review_comment, '[\p{L}\p{M}]+'), lambda word: lower(word)
    )) AS words
    FROM latest
    JOIN (SELECT DISTINCT order_id, english_category FROM categorised_sales) USING (order_id)
    WHERE score > 0 AND english_category IS NOT NULL AND len(words) > 0
), totals AS (
    SELECT english_category, count(*) FILTER (is_negative) AS negatives,
        count(*) FILTER (NOT is_negative) AS remainder
    FROM judged
    GROUP BY ALL
), uses AS (
    SELECT english_category, word, count(*) FILTER (is_negative) AS negative_reviews,
        count(*) FILTER (NOT is_negative) AS other_reviews
    FROM (SELECT english_category, is_negative, unnest(words) AS word FROM judged)
    GROUP BY ALL
    HAVING count(*) > 5
)
SELECT uses.*, (negative_reviews + 0.5e0) * (remainder - other_reviews + 0.5e0)
    / ((other_reviews + 0.5e0) * (negatives - negative_reviews + 0.5e0)) AS odds_ratio
FROM uses JOIN totals USING (english_category)
