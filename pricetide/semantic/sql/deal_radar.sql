SELECT date_day, count(*) FILTER (is_lowest_in_month) AS deals_count, count(DISTINCT product_id) AS products_seen,
       count(DISTINCT product_id) FILTER (is_lowest_in_month) AS products_at_floor
FROM dated_facts
GROUP BY ALL
