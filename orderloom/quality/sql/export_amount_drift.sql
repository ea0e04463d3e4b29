-- One minus the overlap of an export's amounts with all earlier ones, in bands of doubling width.
WITH amounts (dataset, column_name, export_date, cents) AS (
    SELECT 'raw_order_items', 'item_price', export_date, (item_price * 100)::BIGINT
    FROM typed_items
    UNION ALL
    SELECT 'raw_order_items', 'freight_cost', export_date, (freight_cost * 100)::BIGINT
    FROM typed_items
    UNION ALL
    SELECT 'raw_order_payments', 'payment_value', export_date,
        (payment_value::DECIMAL(24, 2) * 100)::BIGINT
    FROM typed_payments
), bands AS (
    SELECT dataset, column_name, export_date, sign(cents) * length(bin(abs(cents))) AS band,
        count(*) AS n
    FROM amounts
    WHERE cents IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT a.dataset, a.column_name, a.export_date, a.band, a.n,
        a.n / sum(b.n) FILTER (b.export_date = a.export_date) AS own,
        coalesce(sum(b.n) FILTER (b.export_date < a.export_date AND b.band = a.band), 0)
            / sum(b.n) FILTER (b.export_date < a.export_date) AS usual
    FROM bands a JOIN bands b USING (column_name)
    GROUP BY a.dataset, a.column_name, a.export_date, a.band, a.n
)
SELECT dataset, column_name, export_date, sum(n)::BIGINT AS value_count,
    1 - sum(least(own, usual)) FILTER (usual IS NOT NULL) AS drift
FROM shares
GROUP BY ALL
