-- Every payment row, as archived and read back.
SELECT * FROM payment
