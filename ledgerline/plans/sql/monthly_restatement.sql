-- include: merged
WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY last_modified DESC NULLS LAST, src DESC) AS rn
    FROM (SELECT *, 0 AS src FROM purchases_a UNION ALL SELECT *, 1 AS src FROM sale_changes)
),
refreshed AS (
    SELECT sale_id, sale_date, total_amount, status FROM newest WHERE rn = 1
    UNION ALL
    SELECT DISTINCT sale_id, sale_date, total_amount, status FROM purchases_b
    WHERE sale_id NOT IN (SELECT sale_id FROM newest)
),
b AS (
    SELECT sale_id, strftime(sale_date, '%Y-%m') AS month, coalesce(total_amount, 0) AS amount
    FROM m_sales WHERE status = 'Completed' AND sale_date IS NOT NULL
),
a AS (
    SELECT sale_id, strftime(sale_date, '%Y-%m') AS month, coalesce(total_amount, 0) AS amount
    FROM refreshed WHERE status = 'Completed' AND sale_date IS NOT NULL
)
SELECT month, count(b.amount) AS orders_before, count(a.amount) AS orders_after,
       coalesce(sum(b.amount), 0) AS revenue_before, coalesce(sum(a.amount), 0) AS revenue_after,
       coalesce(sum(a.amount) FILTER (b.amount IS NULL), 0) AS revenue_added,
       coalesce(sum(b.amount) FILTER (a.amount IS NULL), 0) AS revenue_removed,
       coalesce(sum(a.amount - b.amount), 0) AS revenue_repriced
FROM b FULL JOIN a USING (sale_id, month)
GROUP BY month
