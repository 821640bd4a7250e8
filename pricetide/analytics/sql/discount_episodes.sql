SELECT product_id, first(id ORDER BY place) AS first_id, min(scraped_at) AS started_at, max(scraped_at) AS last_seen_at,
       last(next_at ORDER BY place) AS ended_at, count(*) AS observations, min(sale_price) AS lowest_price
FROM (
    SELECT *, row_number() OVER scrapes AS place, lead(scraped_at) OVER scrapes AS next_at,
           row_number() OVER (PARTITION BY product_id, is_discounted ORDER BY scraped_at, id) AS place_among_alike
    FROM discounts
    WINDOW scrapes AS (PARTITION BY product_id ORDER BY scraped_at, id)
)
WHERE is_discounted
GROUP BY product_id, place - place_among_alike
