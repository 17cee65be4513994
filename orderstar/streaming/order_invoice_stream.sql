-- Current orders with their current transactions of the 30 days after, if any.
WITH o AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
t AS (SELECT * FROM txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated DESC) = 1)
SELECT o.sales_order_id, o.created_at AS ordered_at, t.transaction_id, t.created_at AS invoiced_at
FROM o LEFT JOIN t ON t.sales_order_id = o.sales_order_id
  AND t.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 30 DAY
