SELECT product_id AS product_key, product_name, brand, unit, product_link, id AS source_id,
       (SELECT min(scraped_at) FROM staged s WHERE s.product_id = p.product_id) AS first_seen_at,
       scraped_at AS last_seen_at
FROM products p
