-- include: merged
-- include: enriched
WITH rc AS (SELECT * FROM customers_a UNION ALL SELECT * FROM customers_b),
rp AS (SELECT * FROM products_a UNION ALL SELECT * FROM products_b),
rs AS (SELECT sale_id, customer_id, product_id, sale_date, quantity, unit_price, total_amount, payment_method, status
       FROM purchases_a UNION ALL SELECT * FROM purchases_b),
n AS (
    SELECT 'customers' AS entity, (SELECT count(*) FROM rc) AS r, (SELECT count(*) FROM c_clean) AS t,
           (SELECT sum(10 - ((customer_id IS NOT NULL)::INT + (customer_name IS NOT NULL)::INT + (email IS NOT NULL)::INT
              + (phone IS NOT NULL)::INT + (address IS NOT NULL)::INT + (city IS NOT NULL)::INT + (state IS NOT NULL)::INT
              + (zip_code IS NOT NULL)::INT + (country IS NOT NULL)::INT + (registration_date IS NOT NULL)::INT)) FROM rc) AS nr,
           (SELECT sum(10 - ((customer_id IS NOT NULL)::INT + (customer_name IS NOT NULL)::INT + (email IS NOT NULL)::INT
              + (phone IS NOT NULL)::INT + (address IS NOT NULL)::INT + (city IS NOT NULL)::INT + (state IS NOT NULL)::INT
              + (zip_code IS NOT NULL)::INT + (country IS NOT NULL)::INT + (registration_date IS NOT NULL)::INT)) FROM c_clean) AS nt
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM rp), (SELECT count(*) FROM p_clean),
           (SELECT sum(7 - ((product_id IS NOT NULL)::INT + (product_name IS NOT NULL)::INT + (category IS NOT NULL)::INT
              + (price IS NOT NULL)::INT + (cost IS NOT NULL)::INT + (supplier IS NOT NULL)::INT + (stock_quantity IS NOT NULL)::INT)) FROM rp),
           (SELECT sum(7 - ((product_id IS NOT NULL)::INT + (product_name IS NOT NULL)::INT + (category IS NOT NULL)::INT
              + (price IS NOT NULL)::INT + (cost IS NOT NULL)::INT + (supplier IS NOT NULL)::INT + (stock_quantity IS NOT NULL)::INT)) FROM p_clean)
    UNION ALL
    SELECT 'sales', (SELECT count(*) FROM rs), (SELECT count(*) FROM enriched),
           (SELECT sum(9 - ((sale_id IS NOT NULL)::INT + (customer_id IS NOT NULL)::INT + (product_id IS NOT NULL)::INT
              + (sale_date IS NOT NULL)::INT + (quantity IS NOT NULL)::INT + (unit_price IS NOT NULL)::INT
              + (total_amount IS NOT NULL)::INT + (payment_method IS NOT NULL)::INT + (status IS NOT NULL)::INT)) FROM rs),
           (SELECT sum(20 - ((sale_id IS NOT NULL)::INT + (customer_id IS NOT NULL)::INT + (product_id IS NOT NULL)::INT
              + (sale_date IS NOT NULL)::INT + (quantity IS NOT NULL)::INT + (unit_price IS NOT NULL)::INT
              + (total_amount IS NOT NULL)::INT + (payment_method IS NOT NULL)::INT + (status IS NOT NULL)::INT
              + (customer_name IS NOT NULL)::INT + (email IS NOT NULL)::INT + (city IS NOT NULL)::INT + (state IS NOT NULL)::INT
              + (country IS NOT NULL)::INT + (product_name IS NOT NULL)::INT + (category IS NOT NULL)::INT
              + (price IS NOT NULL)::INT + (cost IS NOT NULL)::INT + (profit IS NOT NULL)::INT + (margin_percent IS NOT NULL)::INT)) FROM enriched)
)
SELECT entity, r AS raw_record_count, t AS transformed_record_count, greatest(0, t - r) AS records_added,
       greatest(0, r - t) AS records_removed, nr::BIGINT AS null_values_raw, nt::BIGINT AS null_values_transformed
FROM n
