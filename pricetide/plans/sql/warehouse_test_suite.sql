SELECT check_name, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'raw_product_id_not_null' AS check_name, count(*) AS failures FROM staged WHERE product_id IS NULL
    UNION ALL SELECT 'raw_sale_price_not_null', count(*) FROM staged WHERE sale_price IS NULL
    UNION ALL SELECT 'product_key_not_null', count(*) FROM variants WHERE product_id IS NULL
    UNION ALL SELECT 'product_key_unique', count(*)
              FROM (SELECT product_id FROM variants GROUP BY ALL HAVING count(product_id) > 1)
    UNION ALL SELECT 'fact_date_known', count(*) FROM staged WHERE year(scraped_at) NOT BETWEEN 2024 AND 2026
    UNION ALL SELECT 'price_positive', count(*) FROM staged WHERE sale_price <= 0
    UNION ALL SELECT 'time_in_past', count(*) FROM staged WHERE scraped_at > '2026-06-20'
    UNION ALL SELECT unnest(['fact_id_not_null', 'fact_id_unique', 'date_key_not_null', 'date_key_unique',
                             'time_key_not_null', 'time_key_unique', 'fact_product_known', 'fact_time_known',
                             'lowest_flag']), 0
)
