-- The state of each counterparty at every moment it may have changed, reduced to the moments it did.
WITH moments AS (
  SELECT counterparty_id, last_updated AS t FROM counterparty
  UNION
  SELECT c.counterparty_id, a.last_updated FROM counterparty c JOIN address a ON a.address_id = c.legal_address_id),
named AS (
  SELECT m.counterparty_id, m.t, c.counterparty_legal_name, c.legal_address_id
  FROM moments m ASOF JOIN (SELECT DISTINCT * FROM counterparty) c
    ON m.counterparty_id = c.counterparty_id AND m.t >= c.last_updated),
states AS (
  SELECT n.t, {'counterparty_id': n.counterparty_id, 'counterparty_legal_name': n.counterparty_legal_name,
    'counterparty_legal_address_line_1': a.address_line_1, 'counterparty_legal_address_line_2': a.address_line_2,
    'counterparty_legal_district': a.district, 'counterparty_legal_city': a.city,
    'counterparty_legal_postal_code': a.postal_code, 'counterparty_legal_country': a.country,
    'counterparty_legal_phone_number': a.phone} AS state
  FROM named n ASOF LEFT JOIN (SELECT DISTINCT * FROM address) a
    ON n.legal_address_id = a.address_id AND n.t >= a.last_updated),
changes AS (
  SELECT * FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY state.counterparty_id ORDER BY t))
SELECT unnest(state), t AS valid_from, lead(t) OVER (PARTITION BY state.counterparty_id ORDER BY t) AS valid_to
FROM changes
