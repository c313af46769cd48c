-- include: merged
-- include: enriched
WITH i AS (
    SELECT year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter, state, sum(profit) AS p
    FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, quarter, avg(p::DOUBLE) AS state_profit_mean FROM i GROUP BY 1, 2
