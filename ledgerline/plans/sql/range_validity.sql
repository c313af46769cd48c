WITH r AS (
    SELECT 'products_a' AS table_name, 'price' AS column_name, 10.0 AS lo, 1000.0 AS hi, count(*) AS total_rows, count(*) FILTER (WHERE price BETWEEN 10 AND 1000) AS valid_rows FROM products_a
    UNION ALL SELECT 'products_a', 'cost', 5, 500, count(*), count(*) FILTER (WHERE cost BETWEEN 5 AND 500) FROM products_a
    UNION ALL SELECT 'products_a', 'stock_quantity', 0, 500, count(*), count(*) FILTER (WHERE stock_quantity BETWEEN 0 AND 500) FROM products_a
    UNION ALL SELECT 'products_b', 'price', 10, 1000, count(*), count(*) FILTER (WHERE price BETWEEN 10 AND 1000) FROM products_b
    UNION ALL SELECT 'products_b', 'cost', 5, 500, count(*), count(*) FILTER (WHERE cost BETWEEN 5 AND 500) FROM products_b
    UNION ALL SELECT 'products_b', 'stock_quantity', 0, 500, count(*), count(*) FILTER (WHERE stock_quantity BETWEEN 0 AND 500) FROM products_b
    UNION ALL SELECT 'purchases_a', 'quantity', 1, 10, count(*), count(*) FILTER (WHERE quantity BETWEEN 1 AND 10) FROM purchases_a
    UNION ALL SELECT 'purchases_b', 'quantity', 1, 10, count(*), count(*) FILTER (WHERE quantity BETWEEN 1 AND 10) FROM purchases_b
    UNION ALL SELECT 'sale_changes', 'quantity', 1, 10, count(*), count(*) FILTER (WHERE quantity BETWEEN 1 AND 10) FROM sale_changes
)
SELECT table_name, column_name, lo::DOUBLE AS lo, hi::DOUBLE AS hi, total_rows, valid_rows,
       100.0 * valid_rows / total_rows AS valid_pct
FROM r
