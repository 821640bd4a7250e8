SELECT msg_offset, product_id, scraped_at, sale_price, stored_floor,
       ((20000 * (stored_floor::BIGINT - sale_price) // stored_floor + 1) // 2 * 0.01)::DECIMAL(12, 2)
           AS below_floor_pct
FROM streamed_prices
JOIN (
    SELECT product_id, min(sale_price) AS stored_floor FROM raw_price_events
    WHERE product_id <> '' AND sale_price > 0 GROUP BY product_id
) USING (product_id)
WHERE sale_price > 0 AND sale_price < stored_floor
