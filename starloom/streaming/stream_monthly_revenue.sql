SELECT CAST(year(order_date_dateorders) AS INTEGER) AS year,
       CAST(month(order_date_dateorders) AS INTEGER) AS month,
       market, count(DISTINCT order_id) AS total_orders, count(*) AS total_line_items,
       {{money_sum; sales}} AS total_revenue, {{money_sum; profit}} AS total_profit
FROM {{typed_deliveries}}
WHERE is_staged AND order_date_dateorders IS NOT NULL
GROUP BY ALL
