SELECT *, rank() OVER (ORDER BY year, month, total_revenue DESC NULLS FIRST) AS place
FROM {{market_months}}
