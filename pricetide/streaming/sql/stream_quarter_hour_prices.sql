SELECT time_bucket(INTERVAL 15 MINUTE, scraped_at) AS window_start, brand, count(*) AS snapshots,
       count(*) FILTER (sale_price < 300000) AS hot_prices, min(sale_price) AS min_sale_price,
       max(sale_price) AS max_sale_price, avg(sale_price) AS average_sale_price
FROM streamed_prices
GROUP BY ALL
