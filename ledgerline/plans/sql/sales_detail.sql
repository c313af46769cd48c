-- include: merged
SELECT s.sale_id, s.sale_date, s.customer_id, c.customer_name, c.city, c.state, c.country,
       s.product_id, p.product_name, p.category, s.quantity, s.unit_price, s.total_amount, p.cost,
       (s.unit_price - p.cost) * s.quantity AS profit,
       CASE WHEN ((s.unit_price) * 100)::HUGEINT = 0 THEN NULL ELSE (sign(((s.unit_price - p.cost) * 100)::HUGEINT) * sign(((s.unit_price) * 100)::HUGEINT) * ((2 * abs(((s.unit_price - p.cost) * 100)::HUGEINT) * 10000 + abs(((s.unit_price) * 100)::HUGEINT)) // (2 * abs(((s.unit_price) * 100)::HUGEINT))))::DOUBLE / 100 END AS margin_percent,
       s.payment_method, s.status
FROM m_sales s
JOIN m_customers c ON s.customer_id = c.customer_id
JOIN m_products p ON s.product_id = p.product_id
WHERE s.status = 'Completed'
