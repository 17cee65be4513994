-- Units per salesperson ranked within the department.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
st AS (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY last_updated DESC) = 1),
dp AS (SELECT * FROM department QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY last_updated DESC) = 1),
per AS (
  SELECT st.staff_id, st.first_name, st.last_name, dp.department_name,
         CAST(count(*) AS BIGINT) AS order_count, CAST(coalesce(sum(so.units_sold), 0) AS BIGINT) AS units
  FROM so JOIN st ON so.staff_id = st.staff_id LEFT JOIN dp ON st.department_id = dp.department_id
  GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY department_name ORDER BY units DESC) AS INTEGER) AS rank_in_department
FROM per
