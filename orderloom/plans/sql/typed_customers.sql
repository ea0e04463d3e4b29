-- Every exported customer row, normalised.
SELECT customer_id, customer_unique_id, trim(customer_zip_prefix, ' ') AS customer_zip_prefix,
    upper(trim(customer_city, ' ')) AS customer_city,
    upper(trim(customer_state, ' ')) AS customer_state, export_date
FROM raw_customers
