-- include: merged
-- include: enriched
WITH v AS (SELECT DISTINCT country, state FROM enriched),
c AS (SELECT country, sum(total_amount) AS country_revenue FROM enriched GROUP BY 1)
SELECT v.country, v.state, c.country_revenue FROM v JOIN c ON v.country IS NOT DISTINCT FROM c.country
