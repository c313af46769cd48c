-- include: merged
-- include: enriched
WITH bp AS (SELECT category, product_id, sum(total_amount)::DOUBLE / NULLIF(count(total_amount), 0) AS a
            FROM enriched GROUP BY 1, 2),
bm AS (SELECT category, month(sale_date) AS m, sum(quantity) AS u FROM enriched GROUP BY 1, 2),
x AS (SELECT category, avg(a) AS avg_order_by_product FROM bp GROUP BY 1),
y AS (SELECT category, avg(u::DOUBLE) AS units_by_month_of_year FROM bm GROUP BY 1)
SELECT x.category, x.avg_order_by_product, y.units_by_month_of_year
FROM x JOIN y ON x.category IS NOT DISTINCT FROM y.category
