-- Exact distinct customers per month; the query's estimate must stay within 5% of it.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1)
SELECT strftime(CAST(created_at AS DATE), '%Y-%m') AS month, CAST(count(DISTINCT counterparty_id) AS BIGINT) AS customers
FROM so GROUP BY 1
