-- The size of each business view and the items that it covers.
SELECT
    (SELECT count(*) FROM seller_late_deliveries) AS late_groups,
    (SELECT coalesce(sum(late_orders), 0)::BIGINT FROM seller_late_deliveries) AS late_items,
    (SELECT count(*) FROM delivery_lag_by_state) AS lag_states,
    (SELECT coalesce(sum(delivered_order_count), 0)::BIGINT FROM delivery_lag_by_state)
        AS delivered_items,
    (SELECT count(*) FROM negative_reviews_mom) AS negative_months,
    (SELECT coalesce(sum(negative_review_count), 0)::BIGINT FROM negative_reviews_mom)
        AS negative_items,
    (SELECT count(*) FROM anomalous_order_values) AS anomalous_items
