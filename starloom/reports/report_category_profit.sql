SELECT category_name, total_profit, avg_margin_pct,
       rank() OVER (ORDER BY total_profit DESC NULLS FIRST) AS place
FROM {{mart_product_profitability}}
