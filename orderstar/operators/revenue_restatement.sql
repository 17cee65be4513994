-- The current orders of every month end, compared with those of the month end before.
WITH months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(last_updated)), date_trunc('month', max(last_updated)),
    INTERVAL 1 MONTH)) AS DATE) AS m FROM sales_order),
known AS (SELECT m, s.* FROM months JOIN sales_order s ON s.last_updated < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, sales_order_id ORDER BY last_updated DESC) = 1),
sums AS (SELECT strftime(created_at, '%Y-%m') AS order_month, currency_id, m, count(*) AS n,
    coalesce(sum(units_sold * unit_price), 0) AS revenue FROM known GROUP BY ALL),
starts AS (SELECT order_month, currency_id, min(m) AS first_month FROM sums GROUP BY ALL),
filled AS (SELECT g.order_month, g.currency_id, months.m, coalesce(s.n, 0) AS n, coalesce(s.revenue, 0) AS revenue
  FROM starts g JOIN months ON months.m >= g.first_month
  LEFT JOIN sums s ON s.m = months.m AND s.order_month = g.order_month AND s.currency_id IS NOT DISTINCT FROM g.currency_id)
SELECT order_month, currency_id, strftime(m, '%Y-%m') AS known_month, n AS order_count, revenue,
       revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month, currency_id ORDER BY m), 0) AS change
FROM filled
