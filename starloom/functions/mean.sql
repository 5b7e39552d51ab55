-- The exact mean of $1, rounded to $2 places.
{{ratio; sum($1); count($1); $2}}
