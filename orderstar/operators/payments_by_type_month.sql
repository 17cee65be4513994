-- Payment count, total and paid amounts per month, type and currency.
WITH pa AS (SELECT * FROM payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1)
SELECT strftime(CAST(pa.created_at AS DATE), '%Y-%m') AS month, pa.payment_type_id, cu.currency_code,
       CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(pa.payment_amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(coalesce(sum(CASE WHEN pa.paid THEN pa.payment_amount END), 0) AS DECIMAL(38,2)) AS paid_amount
FROM pa LEFT JOIN cu ON pa.currency_id = cu.currency_id
GROUP BY ALL
