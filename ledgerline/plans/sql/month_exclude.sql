-- include: merged
-- include: enriched
WITH d AS (SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month FROM enriched WHERE sale_date IS NOT NULL),
y AS (SELECT year, count(*) AS year_orders FROM d GROUP BY 1)
SELECT DISTINCT d.year, d.month, y.year_orders FROM d JOIN y USING (year)
