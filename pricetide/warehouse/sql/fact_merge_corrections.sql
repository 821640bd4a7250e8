WITH versions AS (
    SELECT *, md5(concat(id, strftime(scraped_at, '%Y-%m-%d %H:%M:%S'))) AS fact_id,
           TRY_CAST(regexp_extract(coalesce(raw_data ->> 'pack_quantity', '1'), '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
               AS pack_quantity
    FROM (FROM raw_price_corrections UNION ALL BY NAME FROM raw_price_events)
    QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
)
SELECT fact_id, product_id AS product_key, sale_price,
       (sign(sale_price) * sign(pack_quantity) * 0.01
           * ((200 * abs(sale_price::BIGINT) // nullif(abs(pack_quantity::BIGINT), 0) + 1) // 2)
       )::DECIMAL(12, 2) AS unit_price,
       scraped_at,
       coalesce(sale_price = min(sale_price) OVER (PARTITION BY product_id, date_trunc('month', scraped_at)), false)
           AS is_lowest_in_month,
       old_price, was_lowest
FROM versions
LEFT JOIN (SELECT fact_id, sale_price AS old_price, is_lowest_in_month AS was_lowest FROM facts) USING (fact_id)
