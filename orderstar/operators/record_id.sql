-- Record numbers 1..N by source id of the current rows of each fact source.
SELECT 'sales_order' AS table_name, sales_order_id AS source_id,
       CAST(row_number() OVER (ORDER BY sales_order_id) AS BIGINT) AS record_id
FROM (SELECT DISTINCT sales_order_id FROM sales_order)
UNION ALL
SELECT 'purchase_order', purchase_order_id, CAST(row_number() OVER (ORDER BY purchase_order_id) AS BIGINT)
FROM (SELECT DISTINCT purchase_order_id FROM purchase_order)
UNION ALL
SELECT 'payment', payment_id, CAST(row_number() OVER (ORDER BY payment_id) AS BIGINT)
FROM (SELECT DISTINCT payment_id FROM payment)
