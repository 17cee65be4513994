-- Units and revenue per design, month and currency over current rows.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1)
SELECT so.design_id, strftime(CAST(so.created_at AS DATE), '%Y-%m') AS month, cu.currency_code,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(so.units_sold) AS BIGINT) AS units,
       CAST(sum(so.units_sold * so.unit_price) AS DECIMAL(38,2)) AS revenue
FROM so LEFT JOIN cu ON so.currency_id = cu.currency_id
GROUP BY ALL
