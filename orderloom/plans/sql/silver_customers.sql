-- Each customer's current record.
SELECT * EXCLUDE (export_date) FROM typed_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY export_date DESC, customer_unique_id, customer_zip_prefix, customer_city,
        customer_state
) = 1
