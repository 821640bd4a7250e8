SELECT (row_number() OVER (ORDER BY deals_count DESC, brand NULLS LAST, time_slot))::INTEGER AS place, *
FROM (
    SELECT brand, time_slot, count(*) AS snapshots, count(*) FILTER (is_lowest_in_month) AS deals_count,
           min(sale_price) AS min_sale_price, avg(sale_price) AS average_sale_price,
           avg(unit_price) AS average_unit_price
    FROM wide_facts
    WHERE is_weekend AND scrape_day BETWEEN '2026-03-01' AND '2026-05-31'
    GROUP BY ALL
)
QUALIFY place <= 20
