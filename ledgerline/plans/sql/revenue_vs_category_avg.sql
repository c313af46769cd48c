-- include: merged
-- include: enriched
WITH p AS (SELECT category, product_id, sum(total_amount) AS view_revenue FROM enriched GROUP BY 1, 2),
c AS (SELECT category, sum(total_amount)::DOUBLE / NULLIF(count(total_amount), 0) AS category_avg_sale FROM enriched GROUP BY 1)
SELECT p.category, p.product_id, p.view_revenue, c.category_avg_sale,
       p.view_revenue::DOUBLE - c.category_avg_sale AS revenue_vs_category_avg
FROM p JOIN c ON p.category IS NOT DISTINCT FROM c.category
