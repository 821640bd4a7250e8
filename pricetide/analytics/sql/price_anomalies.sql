WITH baselines AS (
    SELECT d.product_id, d.date_day AS scrape_day, quantile_disc(e.price, 0.5) AS baseline,
           count(*)::INTEGER AS baseline_days
    FROM daily_prices d
    JOIN daily_prices e ON e.product_id = d.product_id AND d.date_day - e.date_day BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT id, product_id, scraped_at, sale_price, baseline, baseline_days,
       if(sale_price > baseline, 'spike', 'drop') AS kind
FROM observed JOIN baselines USING (product_id, scrape_day)
WHERE baseline_days >= 3 AND (sale_price > 2 * baseline::BIGINT OR 2 * sale_price::BIGINT < baseline)
