-- Purchase count, quantity and spend per supplier, month and currency.
WITH po AS (SELECT * FROM purchase_order QUALIFY row_number() OVER (PARTITION BY purchase_order_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1)
SELECT po.counterparty_id, strftime(CAST(po.created_at AS DATE), '%Y-%m') AS month, cu.currency_code,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(po.item_quantity) AS BIGINT) AS quantity,
       CAST(sum(po.item_quantity * po.item_unit_price) AS DECIMAL(38,2)) AS spend
FROM po LEFT JOIN cu ON po.currency_id = cu.currency_id
GROUP BY ALL
