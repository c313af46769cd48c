-- include: merged
-- include: enriched
WITH i AS (SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, status, count(*) AS o
           FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, avg(o::DOUBLE) AS status_orders_mean FROM i GROUP BY 1, 2
