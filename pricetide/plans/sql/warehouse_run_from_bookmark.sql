SELECT fact_id, product_id AS product_key, sale_price, scraped_at, loaded_by_run,
       coalesce(sale_price = min(sale_price) OVER (PARTITION BY product_id, scrape_month ORDER BY loaded_by_run), false)
           AS lowest_when_loaded,
       coalesce(sale_price = min(sale_price) OVER (PARTITION BY product_id, scrape_month), false) AS is_lowest_in_month
FROM (
    SELECT *,
           CASE WHEN greatest(consumed_at, completed_at) < '2026-04-17 16:15' THEN 1
                WHEN greatest(consumed_at, completed_at) < '2026-05-26 06:15' THEN 2
                ELSE 3 END AS loaded_by_run
    FROM snapshots JOIN done_batches USING (batch_id)
)
