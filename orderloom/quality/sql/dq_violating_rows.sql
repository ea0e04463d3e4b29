-- Each sold item, once per rule that it breaks.
WITH tested AS (
    SELECT *, item_price < 0 AS negative_price, total_item_value <= 0 AS non_positive_value,
        freight_cost > 5 * item_price AS excessive_freight,
        item_price IS NULL OR freight_cost IS NULL AS missing_amount,
        purchased_at IS NULL AS unknown_date
    FROM matched_sales
)
SELECT order_id, order_item_id, rule_name, item_price::DOUBLE AS item_price,
    freight_cost::DOUBLE AS freight_cost
FROM tested UNPIVOT (is_broken FOR rule_name IN (
    negative_price, non_positive_value, excessive_freight, missing_amount,
    unknown_customer, unknown_seller, unknown_product, unknown_date
))
WHERE is_broken
