-- include: merged
SELECT * FROM m_sales WHERE sale_date >= TIMESTAMP '2026-06-24 00:00:00'
