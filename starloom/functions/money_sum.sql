-- The exact total of the amount $1.
CAST(sum($1) AS DECIMAL(22, 2))
