-- include: merged
-- include: enriched
SELECT customer_id, min(sale_date) AS first_purchase, date_trunc('month', min(sale_date))::DATE AS cohort_month
FROM enriched GROUP BY 1
