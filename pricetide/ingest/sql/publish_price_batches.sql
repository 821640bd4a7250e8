SELECT 'DATA' AS type, batch_id, response_id, position, product_id, product_name, brand, pack_quantity, sale_price,
       product_link, fetched_at AS sent_at
FROM published_items
UNION ALL BY NAME
SELECT 'EOF' AS type, batch_id, max(fetched_at) AS sent_at FROM search_responses GROUP BY batch_id
