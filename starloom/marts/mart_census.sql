-- The rows of each mart, and the fact lines that they stand for.
SELECT 'mart_delivery_performance' AS mart, count(*) AS row_count, sum(total_orders) AS lines
FROM {{mart_delivery_performance}}
UNION ALL
SELECT 'mart_product_profitability', count(*), sum(total_orders) FROM {{mart_product_profitability}}
UNION ALL
SELECT 'mart_monthly_revenue', count(*), sum(total_line_items) FROM {{mart_monthly_revenue}}
