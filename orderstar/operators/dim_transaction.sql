-- Current transactions, a missing order id shown as 0.
SELECT transaction_id, transaction_type, coalesce(sales_order_id, 0) AS sales_order_id,
       coalesce(purchase_order_id, 0) AS purchase_order_id
FROM txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated DESC) = 1
