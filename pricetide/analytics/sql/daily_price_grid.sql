WITH seen AS (
    SELECT product_id, scrape_day, count(*) AS scrapes, min(sale_price) AS low, max(sale_price) AS high,
           last(sale_price ORDER BY scraped_at, id) AS close_price
    FROM observed GROUP BY ALL
),
grid AS (
    SELECT product_id, unnest(generate_series(min(scrape_day), max(scrape_day), INTERVAL 1 DAY))::DATE AS date_day
    FROM seen GROUP BY product_id
)
SELECT grid.product_id, date_day, if(date_day = scrape_day, scrapes, 0) AS observations,
       if(date_day = scrape_day, low, NULL) AS low_price, if(date_day = scrape_day, high, NULL) AS high_price,
       close_price, (date_day - scrape_day)::INTEGER AS days_stale
FROM grid ASOF JOIN seen ON grid.product_id = seen.product_id AND date_day >= scrape_day
