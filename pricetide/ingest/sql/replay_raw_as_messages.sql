SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY id) AS seq, 'DATA' AS type, id AS event_id,
       json_object('type', 'DATA', 'batch_id', batch_id, 'product_id', product_id, 'product_name', product_name,
                   'brand', brand, 'unit', unit, 'pack_quantity', pack_quantity, 'sale_price', sale_price,
                   'product_link', product_link, 'scraped_at', strftime(scraped_at, '%Y-%m-%d %H:%M:%S'))::VARCHAR
           AS payload
FROM staged WHERE batch_id IS NOT NULL
UNION ALL
SELECT batch_id, count(*) + 1, 'EOF', NULL,
       json_object('type', 'EOF', 'batch_id', batch_id,
                   'timestamp', strftime(max(scraped_at), '%Y-%m-%d %H:%M:%S'))::VARCHAR
FROM staged WHERE batch_id IS NOT NULL GROUP BY batch_id
