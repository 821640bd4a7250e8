WITH chosen AS (
    SELECT * FROM wide_facts LEFT JOIN marketplaces USING (host)
    WHERE contains(product_name, 'Tã quần') AND scrape_day BETWEEN '2026-04-01' AND '2026-05-31'
)
SELECT 'history' AS chart, scrape_day::VARCHAR AS bucket, count(*) AS snapshots, avg(unit_price) AS amount
FROM chosen GROUP BY 2
UNION ALL
SELECT 'golden_hour', strftime(scraped_at, '%u-%H'), count(*), min(unit_price)::DOUBLE FROM chosen GROUP BY 2
UNION ALL
SELECT 'platform', coalesce(platform_name, 'unknown'), count(*), min(unit_price)::DOUBLE FROM chosen GROUP BY 2
