-- Sales revenue by quarter, department and currency over current rows.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
st AS (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY last_updated DESC) = 1),
dp AS (SELECT * FROM department QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1)
SELECT CAST(year(CAST(so.created_at AS DATE)) AS INTEGER) AS year,
       CAST(quarter(CAST(so.created_at AS DATE)) AS INTEGER) AS quarter,
       dp.department_name, cu.currency_code,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(so.units_sold) AS BIGINT) AS units,
       CAST(sum(so.units_sold * so.unit_price) AS DECIMAL(38,2)) AS revenue
FROM so LEFT JOIN st ON so.staff_id = st.staff_id
        LEFT JOIN dp ON st.department_id = dp.department_id
        LEFT JOIN cu ON so.currency_id = cu.currency_id
GROUP BY ALL
