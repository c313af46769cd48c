-- include: merged
SELECT strftime(s.sale_date, '%Y-%m') AS month,
       count(DISTINCT s.customer_id) AS unique_customers,
       count(*) AS total_orders,
       sum(s.total_amount) AS total_revenue,
       sum(s.total_amount)::DOUBLE / count(s.total_amount) AS avg_order_value,
       sum((s.unit_price - p.cost) * s.quantity) AS total_profit,
       CASE WHEN ((sum(s.total_amount)) * 100)::HUGEINT = 0 THEN NULL ELSE (sign(((sum((s.unit_price - p.cost) * s.quantity)) * 100)::HUGEINT) * sign(((sum(s.total_amount)) * 100)::HUGEINT) * ((2 * abs(((sum((s.unit_price - p.cost) * s.quantity)) * 100)::HUGEINT) * 10000 + abs(((sum(s.total_amount)) * 100)::HUGEINT)) // (2 * abs(((sum(s.total_amount)) * 100)::HUGEINT))))::DOUBLE / 100 END
           AS profit_margin_pct
FROM m_sales s JOIN m_products p ON s.product_id = p.product_id
WHERE s.status = 'Completed' AND s.sale_date IS NOT NULL
GROUP BY 1
ORDER BY 1 DESC
