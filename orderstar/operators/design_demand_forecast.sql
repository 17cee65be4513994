-- Smoothing written out: a month counts half as much as the one after it, the first one as much as the second.
WITH so AS (SELECT design_id, units_sold, 12 * year(created_at) + month(created_at) - 1 AS m
  FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
last AS (SELECT max(m) AS last_m FROM so),
monthly AS (SELECT design_id, m, coalesce(sum(units_sold), 0) AS units, min(m) OVER (PARTITION BY design_id) AS first_m
  FROM so WHERE design_id IS NOT NULL GROUP BY design_id, m)
SELECT design_id, printf('%04d-%02d', CAST((last_m + 1) // 12 AS INTEGER), CAST((last_m + 1) % 12 + 1 AS INTEGER)) AS forecast_month,
       CAST(last_m - any_value(first_m) + 1 AS INTEGER) AS months,
       CAST(coalesce(sum(units) FILTER (WHERE m = last_m), 0) AS BIGINT) AS last_units,
       sum(units * CASE WHEN m = first_m THEN power(0.5, last_m - m) ELSE power(0.5, last_m - m + 1) END) AS forecast_units
FROM monthly, last GROUP BY design_id, last_m
