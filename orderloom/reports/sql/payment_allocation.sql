-- Each order's payment spread over its items by the largest remainder method.
WITH valued AS (
    SELECT order_id, order_item_id, total_item_value, total_payment_value,
        (abs(total_payment_value) * 100)::HUGEINT AS cents,
        if(total_item_value > 0, (total_item_value * 100)::HUGEINT, 0) AS worth
    FROM exact_sales
), weighed AS (
    SELECT *, if(max(worth) OVER (PARTITION BY order_id) > 0, worth, 1) AS weight FROM valued
), shared AS (
    SELECT *, cents * weight // sum(weight) OVER whole AS base,
        cents * weight % sum(weight) OVER whole AS rest
    FROM weighed
    WINDOW whole AS (PARTITION BY order_id)
), topped AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, order_item_id)
        <= cents - sum(base) OVER (PARTITION BY order_id) AS gets_cent
    FROM shared
)
SELECT order_id, order_item_id, total_item_value::DOUBLE AS total_item_value,
    sign(total_payment_value) * (base + gets_cent::INTEGER) / 100 AS allocated_payment
FROM topped
