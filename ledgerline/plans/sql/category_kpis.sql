-- include: merged
-- include: enriched
WITH c AS (
    SELECT category, sum(total_amount) AS category_revenue, count(DISTINCT product_id) AS category_products,
           sum(profit) AS p
    FROM enriched GROUP BY 1
), r AS (SELECT *, rank() OVER (ORDER BY category_revenue DESC NULLS LAST)::INTEGER AS category_rank FROM c)
SELECT category, category_revenue,
       100 * category_revenue::DOUBLE / NULLIF((SELECT sum(total_amount) FROM enriched), 0)::DOUBLE AS category_share_pct,
       category_rank,
       CASE WHEN category_rank <= 3 THEN 'Top 3' ELSE 'Other' END AS top_category_flag,
       category_products,
       p::DOUBLE / NULLIF(category_revenue, 0)::DOUBLE AS category_margin_ratio
FROM r
