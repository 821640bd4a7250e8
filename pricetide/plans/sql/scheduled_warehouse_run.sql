WITH gated AS (
    SELECT *, greatest(consumed_at, completed_at) AS seen_from FROM snapshots JOIN done_batches USING (batch_id)
),
after_first AS (
    SELECT *, 1 AS run FROM gated WHERE seen_from < '2026-04-15'
),
after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT *, 2 FROM gated WHERE seen_from < '2026-05-15' AND scraped_at > (SELECT max(scraped_at) FROM after_first)
),
after_third AS (
    SELECT * FROM after_second
    UNION ALL
    SELECT *, 3 FROM gated WHERE scraped_at > (SELECT max(scraped_at) FROM after_second)
)
SELECT fact_id, date_key, time_key, product_id AS product_key, sale_price, pack_quantity, unit_price,
       coalesce(sale_price = min(sale_price) OVER (PARTITION BY run, product_id, scrape_month), false)
           AS is_lowest_in_month,
       scraped_at
FROM after_third
