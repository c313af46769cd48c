WITH k AS (
    SELECT 'customers_a' AS table_name, 'customer_id' AS key_column, customer_id AS k FROM customers_a
    UNION ALL SELECT 'customers_b', 'customer_id', customer_id FROM customers_b
    UNION ALL SELECT 'products_a', 'product_id', product_id FROM products_a
    UNION ALL SELECT 'products_b', 'product_id', product_id FROM products_b
    UNION ALL SELECT 'purchases_a', 'sale_id', sale_id FROM purchases_a
    UNION ALL SELECT 'purchases_b', 'sale_id', sale_id FROM purchases_b
    UNION ALL SELECT 'sale_changes', 'sale_id', sale_id FROM sale_changes
), g AS (SELECT table_name, key_column, k, count(*) AS n FROM k GROUP BY ALL)
SELECT table_name, key_column, sum(n)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows,
       (sum(n) - count(*))::BIGINT AS surplus_rows,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS passed
FROM g GROUP BY ALL
