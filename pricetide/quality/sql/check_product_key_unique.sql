SELECT product_id AS product_key,
       count(DISTINCT [product_name, brand, unit, product_link]) AS variants,
       count(DISTINCT [product_name]) AS names, count(DISTINCT [brand]) AS brands,
       count(DISTINCT [unit]) AS units, count(DISTINCT [product_link]) AS links,
       count(*) AS facts, facts * (variants - 1) AS extra_report_rows
FROM staged
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING variants > 1
