-- The newest row of each payment type: id and name.
SELECT payment_type_id, payment_type_name FROM payment_type
QUALIFY row_number() OVER (PARTITION BY payment_type_id ORDER BY last_updated DESC) = 1
