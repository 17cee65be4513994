-- Outstanding sales receipts per customer and currency by days past the payment date, as of 2023-05-31.
WITH pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1),
o AS (
  SELECT pa.counterparty_id, cu.currency_code, pa.payment_amount AS amt,
         date_diff('day', CASE WHEN regexp_full_match(pa.payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(pa.payment_date, '%Y-%m-%d') AS DATE) END, DATE '2023-05-31') AS days
  FROM pa LEFT JOIN cu ON pa.currency_id = cu.currency_id
  WHERE pa.payment_type_id = 1 AND NOT pa.paid AND pa.payment_amount IS NOT NULL)
SELECT counterparty_id, currency_code,
  CAST(coalesce(sum(CASE WHEN days <= 0 THEN amt END), 0) AS DECIMAL(38,2)) AS not_due,
  CAST(coalesce(sum(CASE WHEN days BETWEEN 1 AND 30 THEN amt END), 0) AS DECIMAL(38,2)) AS d1_30,
  CAST(coalesce(sum(CASE WHEN days BETWEEN 31 AND 60 THEN amt END), 0) AS DECIMAL(38,2)) AS d31_60,
  CAST(coalesce(sum(CASE WHEN days BETWEEN 61 AND 90 THEN amt END), 0) AS DECIMAL(38,2)) AS d61_90,
  CAST(coalesce(sum(CASE WHEN days > 90 THEN amt END), 0) AS DECIMAL(38,2)) AS over_90,
  CAST(coalesce(sum(CASE WHEN days IS NULL THEN amt END), 0) AS DECIMAL(38,2)) AS no_date
FROM o GROUP BY ALL
