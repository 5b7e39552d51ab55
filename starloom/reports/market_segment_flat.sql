SELECT market, CAST(year(order_date_dateorders) AS INTEGER) AS year, customer_segment,
       CASE WHEN abs(sum(sales) FILTER (isfinite(sales))) < 1e20
            THEN {{money_sum; {{as_written; sales; 38, 18}}}}
       END AS revenue,
       {{mean_percent; late_delivery_risk}} AS late_rate_pct
FROM {{staged_lines}}
WHERE order_date_dateorders IS NOT NULL
GROUP BY ALL
