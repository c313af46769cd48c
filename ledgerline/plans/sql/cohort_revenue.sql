-- include: merged
-- include: enriched
WITH c AS (
    SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month, sum(total_amount) AS rev
    FROM enriched GROUP BY 1
)
SELECT cohort_month, count(*) AS cohort_customers, sum(rev) AS cohort_revenue FROM c GROUP BY 1
