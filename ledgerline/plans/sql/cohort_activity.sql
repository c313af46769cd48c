-- include: merged
WITH done AS (
    SELECT customer_id, strftime(sale_date, '%Y-%m') AS order_month, total_amount
    FROM m_sales
    WHERE status = 'Completed' AND customer_id IS NOT NULL AND sale_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month FROM done GROUP BY 1
)
SELECT c.cohort_month, d.order_month, count(DISTINCT d.customer_id) AS active_customers,
       sum(d.total_amount) AS cohort_revenue
FROM done d JOIN cohorts c USING (customer_id)
GROUP BY 1, 2
ORDER BY 1, 2
