-- include: merged
-- include: enriched
WITH v AS (SELECT DISTINCT state, customer_id FROM enriched),
s AS (
    SELECT state, sum(total_amount) AS state_revenue,
           sum(total_amount)::DOUBLE / NULLIF(count(total_amount), 0) AS state_avg_order,
           count(*) AS state_orders
    FROM enriched GROUP BY 1
)
SELECT v.state, v.customer_id, s.state_revenue, s.state_avg_order, s.state_orders
FROM v JOIN s ON v.state IS NOT DISTINCT FROM s.state
