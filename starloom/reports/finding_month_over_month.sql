WITH months AS (FROM {{market_months}} WHERE month BETWEEN 1 AND 12)
SELECT this.market, this.year, this.month, this.total_revenue, this.total_profit,
       CAST(this.total_revenue - prior.total_revenue AS DECIMAL(22, 2)) AS revenue_change,
       CAST(this.total_profit - prior.total_profit AS DECIMAL(22, 2)) AS profit_change,
       {{ratio; 100 * revenue_change; prior.total_revenue; 1}} AS revenue_change_pct
FROM months this
LEFT JOIN months prior
    ON prior.market IS NOT DISTINCT FROM this.market
   AND prior.year * 12 + prior.month + 1 = this.year * 12 + this.month
