SELECT product_id, msg_offset, product_name, sale_price, scraped_at, count(*) OVER (PARTITION BY product_id) AS messages
FROM streamed_prices
WHERE scraped_at <= received_at
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC, msg_offset DESC) = 1
