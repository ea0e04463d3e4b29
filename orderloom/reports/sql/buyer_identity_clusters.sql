-- Each buyer id with the smallest id that reaches it through shared customers. A search starts
-- from every id that has no smaller neighbour.
WITH RECURSIVE spokes AS (
    SELECT customer_unique_id AS id, min(customer_unique_id) OVER (PARTITION BY customer_id) AS hub
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
), links (id, neighbour) AS (
    SELECT * FROM (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes)
), reach (origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(neighbour)
    UNION SELECT origin, neighbour FROM reach JOIN links USING (id) WHERE neighbour > origin
)
SELECT id AS customer_unique_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY id
