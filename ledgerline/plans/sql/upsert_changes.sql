WITH allv AS (
    SELECT *, 0 AS src FROM purchases_a
    UNION ALL
    SELECT *, 1 AS src FROM sale_changes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY last_modified DESC NULLS LAST, src DESC) AS rn
    FROM allv
)
SELECT sale_id, customer_id, product_id, sale_date, quantity, unit_price, total_amount,
       payment_method, status, last_modified
FROM ranked WHERE rn = 1
