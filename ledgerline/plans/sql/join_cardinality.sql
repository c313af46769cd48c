WITH j AS (SELECT count(*) AS joined_rows FROM purchases_a s LEFT JOIN customers_b c ON s.customer_id = c.customer_id),
     o AS (SELECT count(*) AS original_rows FROM purchases_a)
SELECT original_rows, joined_rows, joined_rows - original_rows AS row_change,
       CASE WHEN joined_rows > original_rows THEN 'extra' WHEN joined_rows < original_rows THEN 'lost' ELSE 'intact' END AS outcome
FROM o, j
