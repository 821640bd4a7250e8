SELECT product_id AS product_key, month, count(*) AS snapshots, count(*) FILTER (sale_price < 300000) AS alerts,
       min(sale_price)::INTEGER AS min_sale_price, count(*) FILTER (is_deal) AS deals_count,
       min(date_trunc('second', fetched_at)) FILTER (is_deal) AS first_deal_at
FROM (
    SELECT *, date_trunc('month', fetched_at)::DATE AS month,
           sale_price = min(sale_price) OVER (PARTITION BY product_id, month) AS is_deal
    FROM published_items
    WHERE TRY_CAST(sale_price AS INTEGER) IS NOT NULL
)
GROUP BY ALL
