-- Fact rows whose non-null foreign key has no dimension row (default calendar).
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
po AS (SELECT * FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY last_updated DESC) = 1),
pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
refs AS (
  SELECT 'fact_sales_order' AS fact_table, c.fk_column, c.dimension, so.sales_order_id AS source_id, c.value
  FROM so, LATERAL (VALUES
    ('created_date', 'dim_date', CAST(CAST(so.created_at AS DATE) AS VARCHAR)),
    ('last_updated_date', 'dim_date', CAST(CAST(so.last_updated AS DATE) AS VARCHAR)),
    ('agreed_payment_date', 'dim_date', CASE WHEN regexp_full_match(so.agreed_payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(so.agreed_payment_date, '%Y-%m-%d') AS DATE) AS VARCHAR) END),
    ('agreed_delivery_date', 'dim_date', CASE WHEN regexp_full_match(so.agreed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(so.agreed_delivery_date, '%Y-%m-%d') AS DATE) AS VARCHAR) END),
    ('counterparty_id', 'dim_counterparty', CAST(so.counterparty_id AS VARCHAR)),
    ('currency_id', 'dim_currency', CAST(so.currency_id AS VARCHAR)),
    ('sales_staff_id', 'dim_staff', CAST(so.staff_id AS VARCHAR)),
    ('agreed_delivery_location_id', 'dim_location', CAST(so.agreed_delivery_location_id AS VARCHAR)),
    ('design_id', 'dim_design', CAST(so.design_id AS VARCHAR))) AS c(fk_column, dimension, value)
  UNION ALL
  SELECT 'fact_purchase_order', c.fk_column, c.dimension, po.purchase_order_id, c.value
  FROM po, LATERAL (VALUES
    ('created_date', 'dim_date', CAST(CAST(po.created_at AS DATE) AS VARCHAR)),
    ('last_updated_date', 'dim_date', CAST(CAST(po.last_updated AS DATE) AS VARCHAR)),
    ('agreed_payment_date', 'dim_date', CASE WHEN regexp_full_match(po.agreed_payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(po.agreed_payment_date, '%Y-%m-%d') AS DATE) AS VARCHAR) END),
    ('agreed_delivery_date', 'dim_date', CASE WHEN regexp_full_match(po.agreed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(po.agreed_delivery_date, '%Y-%m-%d') AS DATE) AS VARCHAR) END),
    ('counterparty_id', 'dim_counterparty', CAST(po.counterparty_id AS VARCHAR)),
    ('currency_id', 'dim_currency', CAST(po.currency_id AS VARCHAR)),
    ('staff_id', 'dim_staff', CAST(po.staff_id AS VARCHAR)),
    ('agreed_delivery_location_id', 'dim_location', CAST(po.agreed_delivery_location_id AS VARCHAR))) AS c(fk_column, dimension, value)
  UNION ALL
  SELECT 'fact_payment', c.fk_column, c.dimension, pa.payment_id, c.value
  FROM pa, LATERAL (VALUES
    ('created_date', 'dim_date', CAST(CAST(pa.created_at AS DATE) AS VARCHAR)),
    ('last_updated_date', 'dim_date', CAST(CAST(pa.last_updated AS DATE) AS VARCHAR)),
    ('payment_date', 'dim_date', CASE WHEN regexp_full_match(pa.payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(CAST(try_strptime(pa.payment_date, '%Y-%m-%d') AS DATE) AS VARCHAR) END),
    ('counterparty_id', 'dim_counterparty', CAST(pa.counterparty_id AS VARCHAR)),
    ('currency_id', 'dim_currency', CAST(pa.currency_id AS VARCHAR)),
    ('transaction_id', 'dim_transaction', CAST(pa.transaction_id AS VARCHAR)),
    ('payment_type_id', 'dim_payment_type', CAST(pa.payment_type_id AS VARCHAR))) AS c(fk_column, dimension, value)),
keys AS (
  SELECT 'dim_date' AS dimension, CAST(CAST(d AS DATE) AS VARCHAR) AS value FROM range(DATE '2022-11-01', DATE '2023-05-01', INTERVAL 1 DAY) t(d)
  UNION ALL SELECT DISTINCT 'dim_counterparty', CAST(counterparty_id AS VARCHAR) FROM counterparty
  UNION ALL SELECT DISTINCT 'dim_currency', CAST(currency_id AS VARCHAR) FROM currency
  UNION ALL SELECT DISTINCT 'dim_staff', CAST(staff_id AS VARCHAR) FROM staff
  UNION ALL SELECT DISTINCT 'dim_location', CAST(address_id AS VARCHAR) FROM address
  UNION ALL SELECT DISTINCT 'dim_design', CAST(design_id AS VARCHAR) FROM design
  UNION ALL SELECT DISTINCT 'dim_transaction', CAST(transaction_id AS VARCHAR) FROM txn
  UNION ALL SELECT * FROM (VALUES ('dim_payment_type', '1'), ('dim_payment_type', '2'), ('dim_payment_type', '3'), ('dim_payment_type', '4')))
SELECT r.fact_table, r.fk_column, r.source_id, r.value
FROM refs r
WHERE r.value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.dimension = r.dimension AND k.value = r.value)
