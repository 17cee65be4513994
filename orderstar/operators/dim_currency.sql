-- Currencies named from the lookup on the exact code.
WITH cu AS (SELECT * FROM currency QUALIFY row_number() OVER (PARTITION BY currency_id ORDER BY last_updated DESC) = 1)
SELECT cu.currency_id, cu.currency_code, l.currency_name
FROM cu LEFT JOIN currency_lookup l ON cu.currency_code = l.currency_code
