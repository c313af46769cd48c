c_clean AS (
    SELECT customer_id,
           CASE WHEN customer_name IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(customer_name, '^[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda x: CASE WHEN regexp_matches(x, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN translate(upper(x[1]), 'ǄǇǊǱ', 'ǅǈǋǲ') || lower(x[2:]) ELSE x END), '') END AS customer_name,
           lower(coalesce(email, 'unknown@domain.com')) AS email,
           coalesce(phone, '000-000-0000') AS phone,
           address, city, state, zip_code, country, registration_date
    FROM m_customers
),
p_clean AS (
    SELECT product_id, product_name,
           array_to_string(list_transform(regexp_extract_all(regexp_replace(coalesce(category, 'Uncategorized'), '^[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda x: CASE WHEN regexp_matches(x, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN translate(upper(x[1]), 'ǄǇǊǱ', 'ǅǈǋǲ') || lower(x[2:]) ELSE x END), '') AS category,
           price, cost, supplier, stock_quantity
    FROM m_products
),
enriched AS (
    SELECT s.sale_id, s.customer_id, s.product_id, s.sale_date, s.quantity, s.unit_price,
           s.total_amount, s.payment_method, s.status,
           c.customer_name, c.email, c.city, c.state, c.country,
           p.product_name, p.category, p.price, p.cost,
           (s.unit_price - p.cost) * s.quantity AS profit,
           round((s.unit_price - p.cost)::DOUBLE / NULLIF(s.unit_price, 0)::DOUBLE * 100, 2)
               AS margin_percent
    FROM m_sales s
    LEFT JOIN c_clean c ON s.customer_id = c.customer_id
    LEFT JOIN p_clean p ON s.product_id = p.product_id
    WHERE c.customer_name IS NOT NULL AND p.product_name IS NOT NULL
)
