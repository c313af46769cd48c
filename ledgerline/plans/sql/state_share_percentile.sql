-- include: merged
-- include: enriched
WITH s AS (SELECT state, sum(total_amount) AS state_revenue FROM enriched GROUP BY 1),
sr AS (SELECT *, percent_rank() OVER (ORDER BY state_revenue ASC NULLS FIRST) AS state_revenue_percentile FROM s),
c AS (SELECT country, sum(total_amount) AS country_revenue FROM enriched GROUP BY 1),
pairs AS (SELECT DISTINCT country, state FROM enriched)
SELECT pairs.country, pairs.state, sr.state_revenue, c.country_revenue,
       sr.state_revenue::DOUBLE / NULLIF(c.country_revenue, 0)::DOUBLE AS state_country_share,
       sr.state_revenue_percentile
FROM pairs
JOIN sr ON pairs.state IS NOT DISTINCT FROM sr.state
JOIN c ON pairs.country IS NOT DISTINCT FROM c.country
