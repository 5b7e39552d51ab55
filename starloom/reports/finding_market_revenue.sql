WITH markets AS (
    SELECT market, {{money_sum; sales}} AS total_revenue, {{money_sum; profit}} AS total_profit
    FROM {{dated_market_facts}}
    GROUP BY market
)
SELECT *,
       {{ratio; 100 * total_revenue; sum(total_revenue) OVER (); 1}} AS revenue_share_pct,
       CAST(max(total_revenue) OVER () - total_revenue AS DECIMAL(22, 2)) AS gap_to_leader,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
FROM markets
