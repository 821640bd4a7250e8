SELECT brand,
       CASE WHEN day(scraped_at) = month(scraped_at) THEN 'double'
            WHEN day(scraped_at) = 15 THEN 'mid_month' ELSE 'ordinary' END AS day_kind,
       count(*) AS observations, count(*) FILTER (is_discounted) AS discounted, avg(discount) AS mean_discount
FROM discounts
GROUP BY ALL
