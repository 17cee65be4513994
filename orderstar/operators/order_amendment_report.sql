-- Sales orders held in two or more distinct versions.
WITH v AS (SELECT DISTINCT * FROM sales_order)
SELECT sales_order_id, CAST(count(*) AS BIGINT) AS version_count,
       min(last_updated) AS first_updated, max(last_updated) AS last_updated,
       arg_min_null(units_sold, last_updated) AS first_units, arg_max_null(units_sold, last_updated) AS last_units,
       arg_max_null(units_sold, last_updated) - arg_min_null(units_sold, last_updated) AS units_change
FROM v GROUP BY sales_order_id HAVING count(*) >= 2
