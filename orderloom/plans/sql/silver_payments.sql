-- Each payment's current version.
SELECT * REPLACE (payment_value::DOUBLE AS payment_value) FROM current_payments
