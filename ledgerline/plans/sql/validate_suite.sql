WITH checks AS (
    SELECT 'null_values' AS "check", 'customers' AS table_name, 'all_columns' AS subject,
           (SELECT sum(10 - ((customer_id IS NOT NULL)::INT + (customer_name IS NOT NULL)::INT + (email IS NOT NULL)::INT
              + (phone IS NOT NULL)::INT + (address IS NOT NULL)::INT + (city IS NOT NULL)::INT + (state IS NOT NULL)::INT
              + (zip_code IS NOT NULL)::INT + (country IS NOT NULL)::INT + (registration_date IS NOT NULL)::INT)) FROM customers_a)::BIGINT AS observed
    UNION ALL SELECT 'null_values', 'products', 'all_columns',
           (SELECT sum(7 - ((product_id IS NOT NULL)::INT + (product_name IS NOT NULL)::INT + (category IS NOT NULL)::INT
              + (price IS NOT NULL)::INT + (cost IS NOT NULL)::INT + (supplier IS NOT NULL)::INT + (stock_quantity IS NOT NULL)::INT)) FROM products_a)::BIGINT
    UNION ALL SELECT 'null_values', 'sales', 'all_columns',
           (SELECT sum(10 - ((sale_id IS NOT NULL)::INT + (customer_id IS NOT NULL)::INT + (product_id IS NOT NULL)::INT
              + (sale_date IS NOT NULL)::INT + (quantity IS NOT NULL)::INT + (unit_price IS NOT NULL)::INT
              + (total_amount IS NOT NULL)::INT + (payment_method IS NOT NULL)::INT + (status IS NOT NULL)::INT
              + (last_modified IS NOT NULL)::INT)) FROM purchases_a)::BIGINT
    UNION ALL SELECT 'duplicates', 'customers', 'customer_id',
           coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM customers_a GROUP BY customer_id HAVING count(*) > 1)), 0)::BIGINT
    UNION ALL SELECT 'duplicates', 'products', 'product_id',
           coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM products_a GROUP BY product_id HAVING count(*) > 1)), 0)::BIGINT
    UNION ALL SELECT 'duplicates', 'sales', 'sale_id',
           coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM purchases_a GROUP BY sale_id HAVING count(*) > 1)), 0)::BIGINT
    UNION ALL SELECT 'key_integrity', 'sales', 'customer_id',
           (SELECT count(DISTINCT coalesce(customer_id::VARCHAR, '<null>')) FROM purchases_a
            WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers_a))
    UNION ALL SELECT 'key_integrity', 'sales', 'product_id',
           (SELECT count(DISTINCT coalesce(product_id::VARCHAR, '<null>')) FROM purchases_a
            WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products_a))
)
SELECT "check", table_name, subject, observed, observed = 0 AS passed FROM checks
UNION ALL
SELECT 'overall', 'all', 'all', count(*) FILTER (WHERE observed <> 0), bool_and(observed = 0) FROM checks
