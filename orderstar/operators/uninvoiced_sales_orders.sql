-- Current sales orders that no current transaction names.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
tx AS (SELECT * FROM txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated DESC) = 1)
SELECT sales_order_id, counterparty_id, CAST(created_at AS DATE) AS created_date,
       CAST(units_sold * unit_price AS DECIMAL(38,2)) AS order_amount
FROM so WHERE NOT EXISTS (SELECT 1 FROM tx WHERE tx.sales_order_id = so.sales_order_id)
