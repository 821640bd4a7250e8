WITH RECURSIVE shown AS (
    SELECT DISTINCT product_id, product_link,
           trim(regexp_replace(lower(product_name), '[[:space:]]+', ' ', 'g'), ' ') AS title
    FROM staged WHERE product_id <> ''
),
links AS (
    SELECT a.product_id, b.product_id AS other_id FROM shown a JOIN shown b USING (title) WHERE title <> ''
    UNION
    SELECT a.product_id, b.product_id FROM shown a JOIN shown b USING (product_link)
    WHERE product_link <> '' AND product_link NOT LIKE '%/'
),
reached(product_id, other_id) AS (
    SELECT product_id, product_id FROM shown
    UNION
    SELECT reached.product_id, links.other_id FROM reached JOIN links ON links.product_id = reached.other_id
)
SELECT product_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
