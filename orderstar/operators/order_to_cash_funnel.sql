-- Per order month and currency: orders, invoiced orders, orders with a paid receipt, amounts ordered and received.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
tx AS (SELECT * FROM txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated DESC) = 1),
pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1),
per_order AS (
  SELECT tx.sales_order_id,
         coalesce(sum(CASE WHEN pa.payment_type_id = 1 AND pa.paid THEN pa.payment_amount END), 0) AS received
  FROM tx LEFT JOIN pa ON pa.transaction_id = tx.transaction_id
  WHERE tx.sales_order_id IS NOT NULL GROUP BY tx.sales_order_id)
SELECT strftime(CAST(so.created_at AS DATE), '%Y-%m') AS month, cu.currency_code,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(p.sales_order_id) AS BIGINT) AS invoiced,
       CAST(count(*) FILTER (WHERE p.received > 0) AS BIGINT) AS receipted,
       CAST(coalesce(sum(so.units_sold * so.unit_price), 0) AS DECIMAL(38,2)) AS ordered_amount,
       CAST(coalesce(sum(p.received), 0) AS DECIMAL(38,2)) AS received_amount
FROM so LEFT JOIN per_order p ON so.sales_order_id = p.sales_order_id
        LEFT JOIN cu ON so.currency_id = cu.currency_id
GROUP BY ALL
