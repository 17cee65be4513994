-- Every distinct payment row once.
SELECT DISTINCT * FROM payment
