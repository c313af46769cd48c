-- include: merged
-- include: enriched
WITH m AS (
    SELECT strftime(sale_date, '%Y-%m') AS month, sum(total_amount) AS revenue
    FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1
), l AS (
    SELECT *, lag(revenue, 1) OVER w AS p, lag(revenue, 12) OVER w AS y,
           sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
           avg(revenue::DOUBLE) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_revenue
    FROM m WINDOW w AS (ORDER BY month)
)
SELECT month, revenue,
       100 * (revenue - p)::DOUBLE / NULLIF(p, 0)::DOUBLE AS revenue_growth_pct,
       (revenue - p)::DOUBLE / NULLIF(abs(p), 0)::DOUBLE AS mom_growth,
       (revenue - y)::DOUBLE / NULLIF(abs(y), 0)::DOUBLE AS yoy_growth,
       running_revenue, moving_avg_revenue
FROM l
