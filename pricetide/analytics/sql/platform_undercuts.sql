WITH offers AS (
    SELECT trim(regexp_replace(lower(product_name), '[[:space:]]+', ' ', 'g'), ' ') AS item_name,
           scrape_day AS date_day, platform_name, min(sale_price) AS price
    FROM observed JOIN marketplaces USING (host)
    GROUP BY ALL
)
SELECT own.*, rival.platform_name AS rival_platform, rival.price AS rival_price
FROM offers own
JOIN offers rival ON rival.item_name = own.item_name AND rival.date_day = own.date_day
WHERE own.item_name <> '' AND rival.platform_name <> own.platform_name
  AND rival.price::BIGINT * 5 <= own.price::BIGINT * 4
QUALIFY row_number() OVER (PARTITION BY own.item_name, own.date_day, own.platform_name
                           ORDER BY rival.price, rival.platform_name) = 1
