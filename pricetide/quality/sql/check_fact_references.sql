SELECT dimension, missing_key, count(*) AS facts, min(id) AS first_id
FROM (
    SELECT 'product' AS dimension, product_id AS missing_key, id
    FROM staged ANTI JOIN (SELECT product_id FROM staged WHERE consumed_at < '2026-05-15') USING (product_id)
    UNION ALL
    SELECT 'date', date_key::VARCHAR, id FROM snapshots ANTI JOIN dates USING (date_key)
    UNION ALL
    SELECT 'time', time_key::VARCHAR, id FROM snapshots ANTI JOIN minutes USING (time_key)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
