-- Payments whose counterparty differs from that of the order they pay.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
po AS (SELECT * FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY last_updated DESC) = 1),
tx AS (SELECT * FROM txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated DESC) = 1),
pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1)
SELECT pa.payment_id, pa.transaction_id, 'sale' AS order_kind, so.sales_order_id AS order_id,
       pa.counterparty_id AS payment_counterparty_id, so.counterparty_id AS order_counterparty_id
FROM pa JOIN tx ON pa.transaction_id = tx.transaction_id JOIN so ON tx.sales_order_id = so.sales_order_id
WHERE pa.counterparty_id <> so.counterparty_id
UNION ALL
SELECT pa.payment_id, pa.transaction_id, 'purchase', po.purchase_order_id, pa.counterparty_id, po.counterparty_id
FROM pa JOIN tx ON pa.transaction_id = tx.transaction_id JOIN po ON tx.purchase_order_id = po.purchase_order_id
WHERE pa.counterparty_id <> po.counterparty_id
