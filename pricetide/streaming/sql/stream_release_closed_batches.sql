SELECT msg_offset, batch_id, product_id, sale_price, scraped_at, marker_offset,
       msg_offset > marker_offset AS after_marker
FROM streamed_prices JOIN (SELECT batch_id, min(msg_offset) AS marker_offset FROM markers GROUP BY ALL) USING (batch_id)
