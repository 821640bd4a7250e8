WITH marked AS (
    SELECT *,
           row_number() OVER scrapes = 1
               OR product_name IS DISTINCT FROM lag(product_name) OVER scrapes
               OR brand IS DISTINCT FROM lag(brand) OVER scrapes
               OR unit IS DISTINCT FROM lag(unit) OVER scrapes
               OR product_link IS DISTINCT FROM lag(product_link) OVER scrapes AS is_start
    FROM staged
    WHERE product_id IS NOT NULL AND scraped_at IS NOT NULL
    WINDOW scrapes AS (PARTITION BY product_id ORDER BY scraped_at, id)
),
versions AS (
    SELECT product_id AS product_key, version, product_name, brand, unit, product_link,
           min(scraped_at) AS valid_from, count(*) AS events
    FROM (
        SELECT *, (sum(is_start::INTEGER) OVER (PARTITION BY product_id ORDER BY scraped_at, id))::INTEGER AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (events), lead(valid_from) OVER (PARTITION BY product_key ORDER BY version) AS valid_to, events
FROM versions
