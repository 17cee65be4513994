-- Ordered amount against receipts and refunds paid, per invoiced sales order.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
tx AS (SELECT * FROM txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated DESC) = 1),
pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
agg AS (
  SELECT tx.sales_order_id,
         CAST(coalesce(sum(CASE WHEN pa.payment_type_id = 1 AND pa.paid THEN pa.payment_amount END), 0) AS DECIMAL(38,2)) AS received,
         CAST(coalesce(sum(CASE WHEN pa.payment_type_id = 2 AND pa.paid THEN pa.payment_amount END), 0) AS DECIMAL(38,2)) AS refunded
  FROM tx LEFT JOIN pa ON pa.transaction_id = tx.transaction_id
  WHERE tx.sales_order_id IS NOT NULL
  GROUP BY tx.sales_order_id)
SELECT so.sales_order_id, CAST(so.units_sold * so.unit_price AS DECIMAL(38,2)) AS order_amount,
       agg.received, agg.refunded,
       CAST(so.units_sold * so.unit_price - agg.received + agg.refunded AS DECIMAL(38,2)) AS balance
FROM so JOIN agg ON so.sales_order_id = agg.sales_order_id
