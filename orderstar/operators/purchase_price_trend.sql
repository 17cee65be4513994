-- Per item code, month and currency: orders, priced quantity, spend and quantity-weighted unit price.
WITH po AS (SELECT * FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1),
g AS (
  SELECT po.item_code, strftime(CAST(po.created_at AS DATE), '%Y-%m') AS month, cu.currency_code,
         CAST(count(*) AS BIGINT) AS order_count,
         CAST(coalesce(sum(CASE WHEN po.item_unit_price IS NOT NULL THEN po.item_quantity END), 0) AS BIGINT) AS priced_quantity,
         CAST(coalesce(sum(po.item_quantity * po.item_unit_price), 0) AS DECIMAL(38,2)) AS spend
  FROM po LEFT JOIN cu ON po.currency_id = cu.currency_id GROUP BY ALL)
SELECT *, CASE WHEN priced_quantity > 0 THEN CAST(spend AS DOUBLE) / CAST(priced_quantity AS DOUBLE) END AS avg_unit_price FROM g
