-- include: merged
-- include: enriched
WITH i AS (SELECT sale_date::DATE AS day, category, sum(total_amount) AS r
           FROM enriched WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT day, avg(r::DOUBLE) AS category_revenue_mean FROM i GROUP BY 1
