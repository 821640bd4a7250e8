WITH members AS (
    SELECT product_id, host, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(product_name), '[\pL\p{Nd}]+')) AS words FROM products)
    WHERE product_id <> ''
)
SELECT a.product_id AS left_id, b.product_id AS right_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.word = b.word AND a.product_id < b.product_id AND a.host <> b.host
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
