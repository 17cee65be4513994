-- Days between agreed and actual payment date of receipts, per customer.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
tx AS (SELECT * FROM txn QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated DESC) = 1),
pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
r AS (
  SELECT so.counterparty_id,
         date_diff('day',
           CASE WHEN regexp_full_match(so.agreed_payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(so.agreed_payment_date, '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_full_match(pa.payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(pa.payment_date, '%Y-%m-%d') AS DATE) END) AS days_late
  FROM pa JOIN tx ON pa.transaction_id = tx.transaction_id JOIN so ON tx.sales_order_id = so.sales_order_id
  WHERE pa.payment_type_id = 1 AND pa.paid)
SELECT counterparty_id, CAST(count(*) AS BIGINT) AS receipts, CAST(avg(days_late) AS DOUBLE) AS avg_days_late,
       CAST(max(days_late) AS INTEGER) AS max_days_late,
       CAST(sum(CASE WHEN days_late <= 0 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS on_time_share
FROM r WHERE days_late IS NOT NULL GROUP BY counterparty_id
