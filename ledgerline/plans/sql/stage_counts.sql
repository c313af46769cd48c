-- include: merged
-- include: enriched
SELECT 'customers' AS entity, 'extract_a' AS stage, (SELECT count(*) FROM customers_a) AS row_count
UNION ALL SELECT 'customers', 'extract_b', (SELECT count(*) FROM customers_b)
UNION ALL SELECT 'customers', 'union', (SELECT count(*) FROM customers_a) + (SELECT count(*) FROM customers_b)
UNION ALL SELECT 'customers', 'dedup', (SELECT count(*) FROM m_customers)
UNION ALL SELECT 'products', 'extract_a', (SELECT count(*) FROM products_a)
UNION ALL SELECT 'products', 'extract_b', (SELECT count(*) FROM products_b)
UNION ALL SELECT 'products', 'union', (SELECT count(*) FROM products_a) + (SELECT count(*) FROM products_b)
UNION ALL SELECT 'products', 'dedup', (SELECT count(*) FROM m_products)
UNION ALL SELECT 'sales', 'extract_a', (SELECT count(*) FROM purchases_a)
UNION ALL SELECT 'sales', 'extract_b', (SELECT count(*) FROM purchases_b)
UNION ALL SELECT 'sales', 'union', (SELECT count(*) FROM purchases_a) + (SELECT count(*) FROM purchases_b)
UNION ALL SELECT 'sales', 'dedup', (SELECT count(*) FROM m_sales)
UNION ALL SELECT 'sales', 'final', (SELECT count(*) FROM enriched)
