WITH finished AS (
    SELECT *, min(sale_price) OVER (PARTITION BY product_id, scrape_month) AS month_floor
    FROM snapshots SEMI JOIN done_batches USING (batch_id)
),
latest AS (
    SELECT product_id, product_name, brand, unit, product_link FROM finished
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC NULLS LAST, id DESC) = 1
)
SELECT fact_id, latest.* EXCLUDE (product_id), date_day, day_name AS day_of_week, month, hour_24 AS hour_of_day,
       time_slot, sale_price, unit_price, coalesce(sale_price = month_floor, false) AS is_lowest_in_month,
       if(sale_price > 0, (20000 * (sale_price::BIGINT - month_floor) // sale_price + 1) // 2 * 0.01, 0)::DECIMAL(14, 2)
           AS price_above_floor_pct,
       scraped_at
FROM finished LEFT JOIN latest USING (product_id) LEFT JOIN dates USING (date_key) LEFT JOIN minutes USING (time_key)
