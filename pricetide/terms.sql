-- Definitions that the statements in the packages' sql folders share, in DuckDB's dialect.
WITH staged AS (
    SELECT *,
           raw_data ->> 'brand' AS brand,
           raw_data ->> 'unit' AS unit,
           raw_data ->> 'product_link' AS product_link,
           regexp_extract_all(raw_data ->> 'product_link', '^https://([^/]*)/', 1)[1] AS host,
           TRY_CAST(regexp_extract(coalesce(raw_data ->> 'pack_quantity', '1'), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
               AS pack_quantity,
           scraped_at::DATE AS scrape_day,
           date_trunc('month', scraped_at)::DATE AS scrape_month
    FROM raw_price_events
),
snapshots AS (
    SELECT *,
           md5(concat(id, strftime(scraped_at, '%Y-%m-%d %H:%M:%S'))) AS fact_id,
           strftime(scraped_at, '%Y%m%d')::INTEGER AS date_key,
           strftime(scraped_at, '%H%M')::INTEGER AS time_key,
           (sign(sale_price) * sign(pack_quantity) * 0.01
               * ((200 * abs(sale_price::BIGINT) // nullif(abs(pack_quantity::BIGINT), 0) + 1) // 2)
           )::DECIMAL(12, 2) AS unit_price
    FROM staged
),
facts AS (
    SELECT *,
           min(sale_price) OVER (PARTITION BY product_id, scrape_month) AS month_floor,
           coalesce(sale_price = month_floor, false) AS is_lowest_in_month
    FROM snapshots
),
products AS (
    SELECT * FROM staged
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC NULLS LAST, id DESC) = 1
),
variants AS (
    SELECT DISTINCT product_id, product_name, brand, unit, product_link FROM staged
),
dates AS (
    SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS date_day, year(d)::INTEGER AS year,
           month(d)::INTEGER AS month, day(d)::INTEGER AS day, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS days(d)
),
minutes AS (
    SELECT (m // 60 * 100 + m % 60)::INTEGER AS time_key, (m // 60)::INTEGER AS hour_24,
           (m % 60)::INTEGER AS minute_val, ['Sáng sớm', 'Sáng', 'Chiều', 'Tối'][m // 360 + 1] AS time_slot,
           m IN (0, 540, 720, 1260) AS is_flash_sale_frame
    FROM range(1440) AS day_minutes(m)
),
dated_facts AS (
    SELECT * EXCLUDE (product_name, brand, unit, product_link, host)
    FROM facts LEFT JOIN dates USING (date_key) LEFT JOIN minutes USING (time_key)
),
wide_facts AS (
    SELECT f.*, p.product_name, p.brand, p.unit, p.product_link, p.host
    FROM dated_facts f LEFT JOIN products p USING (product_id)
),
done_batches AS (
    SELECT batch_id, completed_at FROM batch_control WHERE status = 'DONE'
),
observed AS (
    SELECT * FROM staged
    WHERE product_id <> '' AND sale_price > 0 AND scraped_at BETWEEN '2024-01-01' AND consumed_at
),
daily_prices AS (
    SELECT product_id, scrape_day AS date_day, min(sale_price) AS price FROM observed GROUP BY ALL
),
discounts AS (
    SELECT *,
           quantile_disc(sale_price, 0.5) OVER (PARTITION BY product_id, scrape_month) AS usual_price,
           greatest(1 - sale_price / usual_price, 0) AS discount,
           sale_price::BIGINT * 10 <= usual_price::BIGINT * 9 AS is_discounted
    FROM observed
),
messages AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'malformed'
                WHEN (j ->> 'type') = 'DATA' THEN 'data'
                WHEN (j ->> 'type') = 'EOF' THEN 'eof'
                ELSE 'other' END AS route,
           j ->> 'batch_id' AS batch_id,
           j ->> 'product_id' AS product_id,
           j ->> 'product_name' AS product_name,
           j ->> 'brand' AS brand,
           CASE WHEN json_type(j, 'sale_price') LIKE '%BIGINT' THEN TRY_CAST(j ->> 'sale_price' AS INTEGER) END
               AS sale_price,
           CASE WHEN regexp_full_match(j ->> 'scraped_at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(j ->> 'scraped_at', '%Y-%m-%d %H:%M:%S') END AS scraped_at
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS j
        FROM price_messages
    )
),
judged_messages AS (
    SELECT *,
           CASE WHEN route = 'malformed' THEN 'malformed'
                WHEN route = 'other' THEN 'unknown_type'
                WHEN route = 'eof' THEN CASE WHEN batch_id IS NULL THEN 'marker_without_batch' END
                WHEN NOT list_has_all(json_keys(j),
                                      ['batch_id', 'product_id', 'product_name', 'sale_price', 'scraped_at'])
                    THEN 'missing_key'
                WHEN sale_price IS NULL AND json_type(j, 'sale_price') <> 'NULL' THEN 'bad_price'
                WHEN scraped_at IS NULL AND json_type(j, 'scraped_at') <> 'NULL' THEN 'bad_time' END AS reason
    FROM messages
),
streamed_prices AS (
    SELECT *, date_trunc('month', scraped_at)::DATE AS scrape_month FROM messages
    WHERE route = 'data' AND product_id IS NOT NULL AND sale_price IS NOT NULL AND scraped_at IS NOT NULL
),
markers AS (
    SELECT * FROM messages WHERE route = 'eof' AND batch_id IS NOT NULL
),
answers AS (
    SELECT *, CASE WHEN json_type(j, 'data') = 'ARRAY' THEN json_extract(j, '$.data[*]') END AS results
    FROM (
        SELECT DISTINCT *,
               CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS j
        FROM search_responses
    )
),
items AS (
    SELECT *,
           CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN json_type(item, 'name') <> 'VARCHAR' THEN 'bad_name'
                WHEN json_type(item, 'price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_price' END AS flaw,
           if(json_exists(item, 'id'), item ->> 'id', '') AS product_id,
           if(json_exists(item, 'name'), item ->> 'name', '') AS product_name,
           if(json_exists(item, 'brand_name'), item ->> 'brand_name', 'No Brand') AS brand,
           CASE WHEN NOT json_exists(item, 'price') THEN 0
                WHEN json_type(item, 'price') = 'DOUBLE' THEN TRY_CAST(trunc((item ->> 'price')::DOUBLE) AS BIGINT)
                ELSE TRY_CAST(item ->> 'price' AS BIGINT) END AS sale_price,
           'https://' || host || '/' || if(json_exists(item, 'url_path'), item ->> 'url_path', '') AS product_link
    FROM (
        SELECT response_id, batch_id, host, keyword, fetched_at,
               unnest(results) AS item, generate_subscripts(results, 1)::INTEGER AS position
        FROM answers
    )
),
-- Of the digits beyond ASCII, these statements know the full-width and the Arabic-Indic ones.
sized_items AS (
    SELECT *,
           regexp_replace(translate(lower(product_name), '０１２３４５６７８９٠١٢٣٤٥٦٧٨٩', '01234567890123456789'),
                          '[\p{Z}\x{0B}\x{85}]', ' ', 'g') AS plain,
           nullif(regexp_extract(plain, 'x\s*(\d+)', 1), '') AS by_rule_1,
           nullif(regexp_extract(plain, '(combo|set|mua|lốc|thùng)\s*(\d+)', 2), '') AS by_rule_2,
           nullif(regexp_extract(plain, '(\d+)\s*(gói|hộp|bịch|chai|lon|cuộn)', 1), '') AS by_rule_3,
           TRY_CAST(coalesce(by_rule_1, by_rule_2, by_rule_3, '1') AS BIGINT) AS pack_quantity
    FROM items
),
published_items AS (
    SELECT * FROM sized_items QUALIFY count(flaw) OVER (PARTITION BY response_id) = 0
)
