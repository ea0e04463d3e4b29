-- Changes of an order's status from one export to the next.
WITH stages (status, stage) AS (
    VALUES ('CREATED', 1), ('APPROVED', 2), ('INVOICED', 3), ('PROCESSING', 3), ('SHIPPED', 4),
        ('DELIVERED', 5), ('CANCELED', 5), ('UNAVAILABLE', 5)
), numbered AS (
    SELECT order_id, order_status, stage,
        row_number() OVER (PARTITION BY order_id ORDER BY export_date DESC) AS age
    FROM order_per_export LEFT JOIN stages ON status = order_status
)
SELECT a.order_status AS from_status, b.order_status AS to_status, count(*) AS transitions,
    count(*) FILTER (b.age = 1) AS still_current, b.stage < a.stage AS goes_back
FROM numbered a JOIN numbered b ON a.order_id = b.order_id AND a.age = b.age + 1
WHERE a.order_status IS DISTINCT FROM b.order_status
GROUP BY ALL
