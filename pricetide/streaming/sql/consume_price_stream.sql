SELECT msg_offset, batch_id, product_id, product_name, sale_price, scraped_at,
       coalesce(sale_price < 300000, false) AS alerted,
       coalesce(batch_id IN (SELECT batch_id FROM markers), false) AS batch_done
FROM judged_messages
WHERE route = 'data' AND reason IS NULL
