SELECT response_id, position, keyword, platform_name,
       coalesce(flaw, CASE WHEN TRY_CAST(items.sale_price AS INTEGER) IS NULL THEN 'bad_price' END) AS problem,
       CASE WHEN problem IS NULL THEN product_id END AS product_id,
       CASE WHEN problem IS NULL THEN product_name END AS product_name,
       CASE WHEN problem IS NULL THEN brand END AS brand,
       CASE WHEN problem IS NULL THEN TRY_CAST(sale_price AS INTEGER) END AS sale_price,
       CASE WHEN problem IS NULL THEN product_link END AS product_link
FROM items LEFT JOIN marketplaces USING (host)
WHERE position <= 5
