-- Orders and units by delivery country, case and outer spaces ignored.
WITH so AS (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY last_updated DESC) = 1),
ad AS (SELECT * FROM address QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY last_updated DESC) = 1)
SELECT lower(regexp_replace(ad.country, '^\s+|\s+$', '', 'g')) AS country,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(so.units_sold) AS BIGINT) AS units
FROM so LEFT JOIN ad ON so.agreed_delivery_location_id = ad.address_id
GROUP BY ALL
