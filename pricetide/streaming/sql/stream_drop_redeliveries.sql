SELECT min(msg_offset) AS msg_offset, batch_id, product_id, product_name, sale_price, scraped_at
FROM streamed_prices
GROUP BY ALL
