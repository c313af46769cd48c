-- include: merged
-- include: enriched
WITH s AS (SELECT status AS value, count(*) AS value_count FROM enriched WHERE status IS NOT NULL GROUP BY 1),
c AS (SELECT category AS value, count(*) AS value_count FROM p_clean WHERE category IS NOT NULL GROUP BY 1),
rs AS (SELECT 'status' AS column_name, value, value_count,
              row_number() OVER (ORDER BY value_count DESC, value COLLATE C)::INTEGER AS value_rank,
              (SELECT count(*) FROM enriched) AS total_records,
              (SELECT count(DISTINCT status) FROM enriched) AS unique_values,
              (SELECT count(*) FROM enriched WHERE status IS NULL) AS null_count
       FROM s),
rc AS (SELECT 'category' AS column_name, value, value_count,
              row_number() OVER (ORDER BY value_count DESC, value COLLATE C)::INTEGER AS value_rank,
              (SELECT count(*) FROM p_clean) AS total_records,
              (SELECT count(DISTINCT category) FROM p_clean) AS unique_values,
              (SELECT count(*) FROM p_clean WHERE category IS NULL) AS null_count
       FROM c)
SELECT * FROM rs WHERE value_rank <= 10
UNION ALL
SELECT * FROM rc WHERE value_rank <= 10
