-- Four groupings of the current orders, one below the other.
WITH o AS (SELECT s.currency_id, c.currency_code, d.department_name, s.units_sold AS u, s.units_sold * s.unit_price AS a,
    year(s.created_at) || '-Q' || quarter(s.created_at) AS q
  FROM (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1) s
  LEFT JOIN (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY last_updated DESC) = 1) p USING (staff_id)
  LEFT JOIN department d USING (department_id) LEFT JOIN currency c ON c.currency_id = s.currency_id),
g AS (SELECT currency_id, currency_code, q, department_name, false AS all_q, false AS all_d, u, a FROM o
  UNION ALL SELECT currency_id, currency_code, q, NULL, false, true, u, a FROM o
  UNION ALL SELECT currency_id, currency_code, NULL, department_name, true, false, u, a FROM o
  UNION ALL SELECT currency_id, currency_code, NULL, NULL, true, true, u, a FROM o)
SELECT currency_id, currency_code, q AS quarter, department_name, all_q AS all_quarters, all_d AS all_departments,
       count(*) AS order_count, CAST(coalesce(sum(u), 0) AS BIGINT) AS units, coalesce(sum(a), 0) AS revenue
FROM g GROUP BY ALL
