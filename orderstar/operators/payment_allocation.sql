-- Orders and receipts of a customer laid end to end; each pair of overlapping ranges shares an amount.
WITH so AS (SELECT *, CAST(units_sold * unit_price AS DECIMAL(38,2)) AS amount FROM sales_order
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
o AS (SELECT *, sum(amount) OVER (PARTITION BY counterparty_id, currency_id ORDER BY created_at, sales_order_id) AS high
  FROM so WHERE amount > 0 AND counterparty_id IS NOT NULL AND currency_id IS NOT NULL),
r AS (SELECT *, sum(payment_amount) OVER (PARTITION BY counterparty_id, currency_id ORDER BY created_at, payment_id) AS high
  FROM pa WHERE payment_type_id = 1 AND paid AND payment_amount > 0 AND counterparty_id IS NOT NULL AND currency_id IS NOT NULL)
SELECT o.sales_order_id, r.payment_id, o.counterparty_id, o.currency_id,
       CAST(least(o.high, r.high) - greatest(o.high - o.amount, r.high - r.payment_amount) AS DECIMAL(38,2)) AS allocated
FROM o JOIN r ON o.counterparty_id = r.counterparty_id AND o.currency_id = r.currency_id
  AND o.high - o.amount < r.high AND r.high - r.payment_amount < o.high
