-- Current sales orders with the names behind their keys.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
cp AS (SELECT * FROM counterparty QUALIFY row_number() OVER (PARTITION BY counterparty_id ORDER BY last_updated DESC) = 1),
ad AS (SELECT * FROM address QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY last_updated DESC) = 1),
st AS (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY last_updated DESC) = 1),
de AS (SELECT * FROM department QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY last_updated DESC) = 1),
cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1),
ds AS (SELECT * FROM design QUALIFY row_number() OVER (PARTITION BY design_id ORDER BY last_updated DESC) = 1)
SELECT so.sales_order_id, CAST(so.created_at AS DATE) AS created_date,
       CASE WHEN regexp_full_match(agreed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(agreed_delivery_date, '%Y-%m-%d') AS DATE) END AS agreed_delivery_date,
       CASE WHEN regexp_full_match(agreed_payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(agreed_payment_date, '%Y-%m-%d') AS DATE) END AS agreed_payment_date,
       so.units_sold, so.unit_price, CAST(so.units_sold AS DECIMAL(20,0)) * so.unit_price AS revenue,
       ds.design_name, cp.counterparty_legal_name, la.country AS counterparty_legal_country,
       st.first_name, st.last_name, de.department_name, cu.currency_code,
       dl.city AS delivery_city, dl.country AS delivery_country
FROM so LEFT JOIN ds USING (design_id) LEFT JOIN cp USING (counterparty_id)
LEFT JOIN ad la ON la.address_id = cp.legal_address_id LEFT JOIN st ON st.staff_id = so.staff_id
LEFT JOIN de ON de.department_id = st.department_id LEFT JOIN cu ON cu.currency_id = so.currency_id
LEFT JOIN ad dl ON dl.address_id = so.agreed_delivery_location_id
