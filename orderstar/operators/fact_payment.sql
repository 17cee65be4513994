-- One fact row per current payment; timestamps split unpadded, account numbers left out.
WITH pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY payment_id) AS BIGINT) AS payment_record_id, payment_id,
       CAST(created_at AS DATE) AS created_date, strftime(created_at, '%H:%M:%S.%f') AS created_time,
       CAST(last_updated AS DATE) AS last_updated_date, strftime(last_updated, '%H:%M:%S.%f') AS last_updated_time,
       transaction_id, counterparty_id, payment_amount, currency_id, payment_type_id, paid,
       CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) END AS payment_date
FROM pa
