-- Date text of current rows that is not a real yyyy-MM-dd date.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
po AS (SELECT * FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY last_updated DESC) = 1),
pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
t AS (
  SELECT 'sales_order' AS table_name, sales_order_id AS source_id, 'agreed_delivery_date' AS column_name, agreed_delivery_date AS raw_text FROM so
  UNION ALL SELECT 'sales_order', sales_order_id, 'agreed_payment_date', agreed_payment_date FROM so
  UNION ALL SELECT 'purchase_order', purchase_order_id, 'agreed_delivery_date', agreed_delivery_date FROM po
  UNION ALL SELECT 'purchase_order', purchase_order_id, 'agreed_payment_date', agreed_payment_date FROM po
  UNION ALL SELECT 'payment', payment_id, 'payment_date', payment_date FROM pa)
SELECT * FROM t
WHERE raw_text IS NOT NULL
  AND NOT (regexp_full_match(raw_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(raw_text, '%Y-%m-%d') IS NOT NULL)
