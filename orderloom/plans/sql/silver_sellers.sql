-- Each seller's current record.
SELECT * EXCLUDE (export_date) FROM typed_sellers
QUALIFY row_number() OVER (
    PARTITION BY seller_id ORDER BY export_date DESC, seller_zip_prefix, seller_city, seller_state
) = 1
