WITH versions AS (
    SELECT DISTINCT * FROM sale_changes
    UNION ALL
    SELECT * FROM purchases_a
    WHERE (sale_id, last_modified) NOT IN (SELECT (sale_id, last_modified) FROM sale_changes)
       OR last_modified IS NULL
)
SELECT sale_id, customer_id, product_id, sale_date, quantity, unit_price, total_amount,
       payment_method, status, last_modified,
       row_number() OVER w AS version,
       lead(last_modified) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY sale_id) AS is_current,
       lag(status) OVER w AS previous_status
FROM versions
WINDOW w AS (PARTITION BY sale_id ORDER BY last_modified NULLS FIRST)
