-- include: merged
-- include: enriched
WITH s AS (
    SELECT state, sum(total_amount) AS state_revenue, count(DISTINCT customer_id) AS state_customers
    FROM enriched GROUP BY 1
), r AS (
    SELECT *, row_number() OVER (ORDER BY state_revenue DESC NULLS LAST, state ASC NULLS FIRST)::INTEGER AS state_revenue_rank
    FROM s
)
SELECT state, state_revenue, state_customers, state_revenue_rank,
       CASE WHEN state_revenue_rank <= 5 THEN state ELSE 'Other' END AS top_state_label
FROM r
