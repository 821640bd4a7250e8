WITH titles AS (
    SELECT product_name, count(*) AS events,
           ' ' || regexp_replace(translate(lower(product_name), '０１２３４５６７８９٠١٢٣٤٥٦٧٨٩', '01234567890123456789'),
                                 '[\p{Z}\x{0B}\x{85}]', ' ', 'g') || ' ' AS plain
    FROM raw_price_events WHERE product_name IS NOT NULL GROUP BY product_name
)
SELECT product_name,
       TRY_CAST(coalesce(nullif(regexp_extract(plain, 'x\s*(\d+)', 1), ''),
                         nullif(regexp_extract(plain, '(combo|set|mua|lốc|thùng)\s*(\d+)', 2), ''),
                         nullif(regexp_extract(plain, '(\d+)\s*(gói|hộp|bịch|chai|lon|cuộn)', 1), ''),
                         '1') AS BIGINT) AS loose_quantity,
       TRY_CAST(coalesce(nullif(regexp_extract(plain, '[^\pL\d]x\s*(\d+)[^\pL\d]', 1), ''),
                         nullif(regexp_extract(plain, '[^\pL\d](combo|set|mua|lốc|thùng)\s*(\d+)[^\pL\d]', 2), ''),
                         nullif(regexp_extract(plain, '[^\pL\d](\d+)\s*(gói|hộp|bịch|chai|lon|cuộn)[^\pL\d]', 1), ''),
                         '1') AS BIGINT) AS strict_quantity,
       events
FROM titles
WHERE loose_quantity IS DISTINCT FROM strict_quantity
