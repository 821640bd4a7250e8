SELECT grain, date_trunc(grain, scraped_at)::TIMESTAMP AS period_start,
       count(*) AS snapshots, count(*) FILTER (is_lowest_in_month) AS deals_count,
       min(sale_price) AS min_sale_price, avg(sale_price) AS average_sale_price, avg(unit_price) AS average_unit_price
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month', 'quarter', 'year']) AS grain FROM facts)
GROUP BY ALL
