-- Every exported seller row, normalised.
SELECT seller_id, trim(seller_zip_prefix, ' ') AS seller_zip_prefix,
    upper(trim(seller_city, ' ')) AS seller_city,
    upper(trim(seller_state, ' ')) AS seller_state, export_date
FROM raw_sellers
