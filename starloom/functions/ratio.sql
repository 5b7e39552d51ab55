-- The decimal $1 over the decimal $2, rounded to $3 places with halves away from zero.
{{integer_ratio; CAST(($1) * 10000 AS HUGEINT); CAST(($2) * 10000 AS HUGEINT); $3}}
