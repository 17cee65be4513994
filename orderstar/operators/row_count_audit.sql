-- Rows of each raw table, its distinct ids and the rows of the star table built from it.
WITH cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1)
SELECT 'address' AS source_table, 'dim_location' AS star_table, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(DISTINCT address_id) AS BIGINT) AS current_rows, CAST(count(DISTINCT address_id) AS BIGINT) AS star_rows FROM address
UNION ALL SELECT 'counterparty', 'dim_counterparty', count(*), count(DISTINCT counterparty_id), count(DISTINCT counterparty_id) FROM counterparty
UNION ALL SELECT 'currency', 'dim_currency', count(*), count(DISTINCT currency_id), (SELECT count(*) FROM cu LEFT JOIN currency_lookup l ON cu.currency_code = l.currency_code) FROM currency
UNION ALL SELECT 'design', 'dim_design', count(*), count(DISTINCT design_id), count(DISTINCT design_id) FROM design
UNION ALL SELECT 'staff', 'dim_staff', count(*), count(DISTINCT staff_id), count(DISTINCT staff_id) FROM staff
UNION ALL SELECT 'txn', 'dim_transaction', count(*), count(DISTINCT transaction_id), count(DISTINCT transaction_id) FROM txn
UNION ALL SELECT 'sales_order', 'fact_sales_order', count(*), count(DISTINCT sales_order_id), count(DISTINCT sales_order_id) FROM sales_order
UNION ALL SELECT 'purchase_order', 'fact_purchase_order', count(*), count(DISTINCT purchase_order_id), count(DISTINCT purchase_order_id) FROM purchase_order
UNION ALL SELECT 'payment', 'fact_payment', count(*), count(DISTINCT payment_id), count(DISTINCT payment_id) FROM payment
