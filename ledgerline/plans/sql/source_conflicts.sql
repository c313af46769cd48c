WITH ca AS (UNPIVOT (SELECT customer_id, coalesce(COLUMNS(* EXCLUDE customer_id)::VARCHAR, chr(1)) FROM customers_a) ON COLUMNS(* EXCLUDE customer_id)),
cb AS (UNPIVOT (SELECT DISTINCT customer_id, coalesce(COLUMNS(* EXCLUDE customer_id)::VARCHAR, chr(1)) FROM customers_b) ON COLUMNS(* EXCLUDE customer_id)),
pa AS (UNPIVOT (SELECT product_id, coalesce(COLUMNS(* EXCLUDE product_id)::VARCHAR, chr(1)) FROM products_a) ON COLUMNS(* EXCLUDE product_id)),
pb AS (UNPIVOT (SELECT DISTINCT product_id, coalesce(COLUMNS(* EXCLUDE product_id)::VARCHAR, chr(1)) FROM products_b) ON COLUMNS(* EXCLUDE product_id)),
sa AS (UNPIVOT (SELECT sale_id, coalesce(COLUMNS(* EXCLUDE (sale_id, last_modified))::VARCHAR, chr(1)) FROM purchases_a) ON COLUMNS(* EXCLUDE sale_id)),
sb AS (UNPIVOT (SELECT DISTINCT sale_id, coalesce(COLUMNS(* EXCLUDE sale_id)::VARCHAR, chr(1)) FROM purchases_b) ON COLUMNS(* EXCLUDE sale_id)),
pairs AS (
    SELECT 'customers' AS entity, customer_id AS key_value, name AS column_name,
           nullif(ca.value, chr(1)) AS value_a, nullif(cb.value, chr(1)) AS value_b
    FROM ca JOIN cb USING (customer_id, name)
    UNION ALL
    SELECT 'products', product_id, name, nullif(pa.value, chr(1)), nullif(pb.value, chr(1))
    FROM pa JOIN pb USING (product_id, name)
    UNION ALL
    SELECT 'sales', sale_id, name, nullif(sa.value, chr(1)), nullif(sb.value, chr(1))
    FROM sa JOIN sb USING (sale_id, name)
)
SELECT entity, key_value, column_name,
       CASE WHEN value_a IS NULL THEN 'missing_in_a' WHEN value_b IS NULL THEN 'missing_in_b' ELSE 'different' END AS conflict,
       value_a, value_b
FROM pairs
WHERE value_a IS DISTINCT FROM value_b
