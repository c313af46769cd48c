WITH prev AS (SELECT DISTINCT * FROM purchases_b),
cur AS (
    SELECT sale_id, customer_id, product_id, sale_date, quantity, unit_price, total_amount,
           payment_method, status
    FROM purchases_a
), labelled AS (
    SELECT c.*,
           CASE WHEN p.sale_id IS NULL THEN 'new'
                WHEN c.customer_id IS DISTINCT FROM p.customer_id
                  OR c.product_id IS DISTINCT FROM p.product_id
                  OR c.sale_date IS DISTINCT FROM p.sale_date
                  OR c.quantity IS DISTINCT FROM p.quantity
                  OR c.unit_price IS DISTINCT FROM p.unit_price
                  OR c.total_amount IS DISTINCT FROM p.total_amount
                  OR c.payment_method IS DISTINCT FROM p.payment_method
                  OR c.status IS DISTINCT FROM p.status THEN 'changed'
                ELSE 'unchanged' END AS change_type
    FROM cur c LEFT JOIN prev p ON c.sale_id = p.sale_id
)
SELECT *, CASE WHEN change_type <> 'unchanged' THEN TIMESTAMP '2026-07-01 00:00:00' END AS last_modified
FROM labelled
