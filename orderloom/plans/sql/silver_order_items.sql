-- Each item's current version.
SELECT * REPLACE (item_price::DOUBLE AS item_price, freight_cost::DOUBLE AS freight_cost)
FROM current_items
