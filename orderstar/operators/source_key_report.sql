-- Repeated ids per raw table, split into identical repeats and amended versions.
WITH r AS (
  SELECT 'address' AS t, address_id AS id, count(*) AS n, count(DISTINCT address) AS v FROM address GROUP BY 2
  UNION ALL SELECT 'counterparty', counterparty_id, count(*), count(DISTINCT counterparty) FROM counterparty GROUP BY 2
  UNION ALL SELECT 'currency', currency_id, count(*), count(DISTINCT currency) FROM currency GROUP BY 2
  UNION ALL SELECT 'department', department_id, count(*), count(DISTINCT department) FROM department GROUP BY 2
  UNION ALL SELECT 'design', design_id, count(*), count(DISTINCT design) FROM design GROUP BY 2
  UNION ALL SELECT 'staff', staff_id, count(*), count(DISTINCT staff) FROM staff GROUP BY 2
  UNION ALL SELECT 'sales_order', sales_order_id, count(*), count(DISTINCT sales_order) FROM sales_order GROUP BY 2
  UNION ALL SELECT 'purchase_order', purchase_order_id, count(*), count(DISTINCT purchase_order) FROM purchase_order GROUP BY 2
  UNION ALL SELECT 'txn', transaction_id, count(*), count(DISTINCT txn) FROM txn GROUP BY 2
  UNION ALL SELECT 'payment', payment_id, count(*), count(DISTINCT payment) FROM payment GROUP BY 2)
SELECT t AS table_name, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_ids,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_ids,
       CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) AS amended_ids,
       CAST(sum(n) - sum(v) AS BIGINT) AS identical_extra_rows
FROM r GROUP BY t
