SELECT 'both' AS label, (SELECT count(*) FROM purchases_a s JOIN customers_a c ON s.customer_id = c.customer_id) AS rows
UNION ALL SELECT 'left_only', (SELECT count(*) FROM purchases_a s WHERE NOT EXISTS (SELECT 1 FROM customers_a c WHERE c.customer_id = s.customer_id))
UNION ALL SELECT 'right_only', (SELECT count(*) FROM customers_a c WHERE NOT EXISTS (SELECT 1 FROM purchases_a s WHERE c.customer_id = s.customer_id))
