-- include: merged
-- include: enriched
WITH p AS (
    SELECT category, product_id, sum(total_amount) AS product_revenue, sum(quantity) AS product_units
    FROM enriched GROUP BY 1, 2
), c AS (SELECT category, sum(total_amount) AS cr FROM enriched GROUP BY 1)
SELECT p.category, p.product_id, p.product_revenue,
       p.product_revenue::DOUBLE / NULLIF(c.cr, 0)::DOUBLE AS category_share,
       p.product_units,
       row_number() OVER (PARTITION BY p.category ORDER BY p.product_units DESC NULLS LAST, p.product_id)::INTEGER
           AS units_rank_in_category,
       p.product_units::DOUBLE / NULLIF((SELECT sum(product_units)::DOUBLE / count(product_units) FROM p), 0)
           AS units_vs_avg_product
FROM p LEFT JOIN c ON p.category IS NOT DISTINCT FROM c.category
