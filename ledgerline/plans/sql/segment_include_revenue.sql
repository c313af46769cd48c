-- include: merged
-- include: enriched
WITH i AS (
    SELECT e.product_id, lower(trim(s.customer_segment)) AS segment, sum(e.total_amount) AS revenue
    FROM enriched e LEFT JOIN customer_segments s ON e.customer_id = s.customer_id
    GROUP BY 1, 2
)
SELECT product_id, avg(revenue::DOUBLE) AS segment_revenue_mean FROM i GROUP BY 1
