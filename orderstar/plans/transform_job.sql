-- Rows of each star table built from the current rows; the calendar covers the default range and every fact date.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
po AS (SELECT * FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY last_updated DESC) = 1),
pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1),
d AS (
  SELECT CAST(created_at AS DATE) AS d FROM so UNION ALL SELECT CAST(last_updated AS DATE) FROM so
  UNION ALL SELECT CAST(try_strptime(agreed_payment_date, '%Y-%m-%d') AS DATE) FROM so WHERE regexp_full_match(agreed_payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  UNION ALL SELECT CAST(try_strptime(agreed_delivery_date, '%Y-%m-%d') AS DATE) FROM so WHERE regexp_full_match(agreed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  UNION ALL SELECT CAST(created_at AS DATE) FROM po UNION ALL SELECT CAST(last_updated AS DATE) FROM po
  UNION ALL SELECT CAST(try_strptime(agreed_payment_date, '%Y-%m-%d') AS DATE) FROM po WHERE regexp_full_match(agreed_payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  UNION ALL SELECT CAST(try_strptime(agreed_delivery_date, '%Y-%m-%d') AS DATE) FROM po WHERE regexp_full_match(agreed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  UNION ALL SELECT CAST(created_at AS DATE) FROM pa UNION ALL SELECT CAST(last_updated AS DATE) FROM pa
  UNION ALL SELECT CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE) FROM pa WHERE regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT 'dim_counterparty' AS table_name, CAST(count(DISTINCT counterparty_id) AS BIGINT) AS row_count FROM counterparty
UNION ALL SELECT 'dim_currency', (SELECT count(*) FROM cu LEFT JOIN currency_lookup l ON cu.currency_code = l.currency_code)
UNION ALL SELECT 'dim_date', (SELECT date_diff('day', least(DATE '2022-11-01', min(d)), greatest(DATE '2023-04-30', max(d))) + 1 FROM d)
UNION ALL SELECT 'dim_design', count(DISTINCT design_id) FROM design
UNION ALL SELECT 'dim_location', count(DISTINCT address_id) FROM address
UNION ALL SELECT 'dim_payment_type', count(DISTINCT payment_type_id) FROM payment_type
UNION ALL SELECT 'dim_staff', count(DISTINCT staff_id) FROM staff
UNION ALL SELECT 'dim_transaction', count(DISTINCT transaction_id) FROM txn
UNION ALL SELECT 'fact_sales_order', count(*) FROM so
UNION ALL SELECT 'fact_purchase_order', count(*) FROM po
UNION ALL SELECT 'fact_payment', count(*) FROM pa
