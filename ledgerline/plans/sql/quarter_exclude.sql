-- include: merged
-- include: enriched
WITH d AS (SELECT year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter, total_amount
           FROM enriched WHERE sale_date IS NOT NULL),
y AS (SELECT year, sum(total_amount)::DOUBLE / NULLIF(count(total_amount), 0) AS year_avg_amount FROM d GROUP BY 1)
SELECT DISTINCT d.year, d.quarter, y.year_avg_amount FROM d JOIN y USING (year)
