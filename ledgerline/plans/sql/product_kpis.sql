-- include: merged
-- include: enriched
WITH p AS (
    SELECT product_id, sum(total_amount) AS product_revenue, sum(quantity) AS product_units,
           sum(profit) AS pr, min(sale_date) AS product_first_sale,
           sum(unit_price)::DOUBLE / NULLIF(count(unit_price), 0) AS product_avg_price
    FROM enriched GROUP BY 1
)
SELECT product_id, product_revenue, product_units,
       100 * pr::DOUBLE / NULLIF(product_revenue, 0)::DOUBLE AS product_margin_pct,
       pr::DOUBLE / NULLIF(product_revenue, 0)::DOUBLE AS product_margin_ratio,
       CASE WHEN product_revenue >= 0.8 * (SELECT max(product_revenue) FROM p) THEN 'Top 20%' ELSE 'Other' END
           AS top_product_flag,
       product_first_sale, product_avg_price
FROM p
