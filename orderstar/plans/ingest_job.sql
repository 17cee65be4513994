-- Rows written per extracted table: every row of the source table, repeats included.
SELECT 'address' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM address
UNION ALL SELECT 'counterparty', count(*) FROM counterparty
UNION ALL SELECT 'currency', count(*) FROM currency
UNION ALL SELECT 'department', count(*) FROM department
UNION ALL SELECT 'design', count(*) FROM design
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'sales_order', count(*) FROM sales_order
UNION ALL SELECT 'purchase_order', count(*) FROM purchase_order
UNION ALL SELECT 'txn', count(*) FROM txn
UNION ALL SELECT 'payment', count(*) FROM payment
