-- include: merged
WITH per_product AS (
    SELECT p.product_id, p.product_name, p.category,
           count(*) AS times_sold,
           sum(s.quantity) AS total_units_sold,
           sum(s.total_amount) AS total_revenue,
           sum((s.unit_price - p.cost) * s.quantity) AS total_profit
    FROM m_products p JOIN m_sales s ON s.product_id = p.product_id
    WHERE s.status = 'Completed'
    GROUP BY ALL
    HAVING sum(s.total_amount) > 0
)
SELECT *,
       CASE WHEN ((total_revenue) * 100)::HUGEINT = 0 THEN NULL ELSE (sign(((total_profit) * 100)::HUGEINT) * sign(((total_revenue) * 100)::HUGEINT) * ((2 * abs(((total_profit) * 100)::HUGEINT) * 10000 + abs(((total_revenue) * 100)::HUGEINT)) // (2 * abs(((total_revenue) * 100)::HUGEINT))))::DOUBLE / 100 END AS profit_margin,
       percent_rank() OVER (ORDER BY total_revenue) AS revenue_percentile
FROM per_product
