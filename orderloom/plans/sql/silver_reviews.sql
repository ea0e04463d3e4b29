-- The current version of each review of an order.
SELECT review_id, order_id, review_score FROM typed_reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id, order_id ORDER BY export_date DESC, review_score
) = 1
