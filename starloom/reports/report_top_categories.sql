SELECT CAST(row_number() OVER (ORDER BY total_profit DESC NULLS FIRST, department_name NULLS LAST,
                                        category_name NULLS LAST) AS INTEGER) AS place,
       category_name, total_profit, avg_margin_pct
FROM {{mart_product_profitability}}
QUALIFY place <= 5
