-- One fact row per current purchase order; both timestamps padded to a fraction.
WITH po AS (SELECT *,
              CASE WHEN created_at = date_trunc('second', created_at) THEN created_at + INTERVAL 1 MICROSECOND ELSE created_at END AS ca,
              CASE WHEN last_updated = date_trunc('second', last_updated) THEN last_updated + INTERVAL 1 MICROSECOND ELSE last_updated END AS lu
            FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY last_updated DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY purchase_order_id) AS BIGINT) AS purchase_record_id, purchase_order_id,
       CAST(ca AS DATE) AS created_date, strftime(ca, '%H:%M:%S.%f') AS created_time,
       CAST(lu AS DATE) AS last_updated_date, strftime(lu, '%H:%M:%S.%f') AS last_updated_time,
       staff_id, counterparty_id, item_code, item_quantity, item_unit_price, currency_id,
       CASE WHEN regexp_full_match(agreed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(agreed_delivery_date, '%Y-%m-%d') AS DATE) END AS agreed_delivery_date,
       CASE WHEN regexp_full_match(agreed_payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(agreed_payment_date, '%Y-%m-%d') AS DATE) END AS agreed_payment_date,
       agreed_delivery_location_id
FROM po
