-- Distance, freight, speed and lateness per seller state and customer state.
SELECT s.state AS seller_state, c.state AS customer_state, count(*) AS item_count,
    avg(CASE WHEN abs(s.latitude) <= 90 AND abs(c.latitude) <= 90
            AND abs(s.longitude) <= 180 AND abs(c.longitude) <= 180
        THEN 2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(c.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(c.latitude))
                * pow(sin(radians(c.longitude - s.longitude) / 2), 2)
        ))) END) AS avg_distance_km,
    avg(freight_cost) AS avg_freight,
    avg(carrier_handoff::DATE - purchase_date) AS avg_handling_days,
    avg(delivered_at::DATE - carrier_handoff::DATE) AS avg_transit_days,
    avg((delivered_at > est_delivery_date)::INTEGER) AS late_share
FROM sold_items JOIN dim_seller s USING (seller_id) JOIN dim_customer c USING (customer_id)
GROUP BY ALL
