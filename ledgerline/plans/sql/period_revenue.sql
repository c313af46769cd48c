-- include: merged
-- include: enriched
WITH d AS (SELECT year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter,
                  month(sale_date)::INTEGER AS month, total_amount
           FROM enriched WHERE sale_date IS NOT NULL)
SELECT year, quarter, month, sum(total_amount) AS month_revenue,
       (SELECT sum(total_amount) FROM d d2 WHERE d2.year = d.year AND d2.quarter = d.quarter) AS quarter_revenue,
       (SELECT sum(total_amount) FROM d d2 WHERE d2.year = d.year) AS year_revenue
FROM d GROUP BY 1, 2, 3
