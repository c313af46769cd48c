-- include: merged
-- include: enriched
WITH c AS (SELECT customer_id, sum(total_amount) AS customer_revenue FROM enriched GROUP BY 1)
SELECT customer_id, customer_revenue,
       customer_revenue::DOUBLE / NULLIF((SELECT sum(customer_revenue) FROM c), 0)::DOUBLE AS revenue_share,
       row_number() OVER (ORDER BY customer_revenue DESC NULLS LAST, customer_id)::INTEGER AS revenue_rank,
       customer_revenue::DOUBLE - (SELECT sum(customer_revenue)::DOUBLE / count(customer_revenue) FROM c) AS spend_vs_avg_customer
FROM c
