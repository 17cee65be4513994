-- Paid money in and out per currency and month of payment, with the net position.
WITH pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1),
k AS (
  SELECT cu.currency_code, pa.payment_type_id, pa.payment_amount AS amt,
         CASE WHEN regexp_full_match(pa.payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(pa.payment_date, '%Y-%m-%d') AS DATE) END AS d
  FROM pa LEFT JOIN cu ON pa.currency_id = cu.currency_id
  WHERE pa.paid AND pa.payment_amount IS NOT NULL AND pa.payment_type_id IN (1, 2, 3, 4))
SELECT currency_code, strftime(d, '%Y-%m') AS month,
  CAST(coalesce(sum(CASE WHEN payment_type_id IN (1, 4) THEN amt END), 0) AS DECIMAL(38,2)) AS inflow,
  CAST(coalesce(sum(CASE WHEN payment_type_id IN (2, 3) THEN amt END), 0) AS DECIMAL(38,2)) AS outflow,
  CAST(coalesce(sum(CASE WHEN payment_type_id IN (1, 4) THEN amt END), 0)
       - coalesce(sum(CASE WHEN payment_type_id IN (2, 3) THEN amt END), 0) AS DECIMAL(38,2)) AS net
FROM k WHERE d IS NOT NULL GROUP BY ALL
