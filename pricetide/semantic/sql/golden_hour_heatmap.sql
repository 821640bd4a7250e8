SELECT h::INTEGER AS hour_of_day,
       min(unit_price) FILTER (isodow(scraped_at) = 1) AS monday,
       min(unit_price) FILTER (isodow(scraped_at) = 2) AS tuesday,
       min(unit_price) FILTER (isodow(scraped_at) = 3) AS wednesday,
       min(unit_price) FILTER (isodow(scraped_at) = 4) AS thursday,
       min(unit_price) FILTER (isodow(scraped_at) = 5) AS friday,
       min(unit_price) FILTER (isodow(scraped_at) = 6) AS saturday,
       min(unit_price) FILTER (isodow(scraped_at) = 7) AS sunday,
       count(id) AS snapshots
FROM range(24) AS day_hours(h) LEFT JOIN snapshots ON hour(scraped_at) = h
GROUP BY h
