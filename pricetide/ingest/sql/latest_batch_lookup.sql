SELECT id, batch_id, product_id, product_name, sale_price, scraped_at, raw_data, completed_at
FROM raw_price_events JOIN done_batches USING (batch_id)
QUALIFY rank() OVER (ORDER BY completed_at DESC, batch_id DESC) = 1
