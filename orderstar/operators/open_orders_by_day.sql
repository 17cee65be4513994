-- Every day from the first to the last with an open order, and the orders open on it.
WITH so AS (SELECT CAST(created_at AS DATE) AS first_day, units_sold,
    CASE WHEN regexp_full_match(agreed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(agreed_delivery_date, '%Y-%m-%d') AS DATE) END AS due
  FROM (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1)),
o AS (SELECT * FROM so WHERE due > first_day),
days AS (SELECT CAST(unnest(generate_series(min(first_day), max(due) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(first_day) AS open_orders, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS open_units
FROM days LEFT JOIN o ON day >= first_day AND day < due GROUP BY day
