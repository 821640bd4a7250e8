SELECT * FROM (
    SELECT id,
           unnest([
               CASE WHEN product_id IS NULL THEN 'product_id_null' END,
               CASE WHEN sale_price IS NULL THEN 'sale_price_null' END,
               CASE WHEN sale_price <= 0 THEN 'price_not_positive' END,
               CASE WHEN scraped_at > '2026-06-20' THEN 'time_in_future' END,
               CASE WHEN pack_quantity IS NULL THEN 'pack_unreadable' END,
               CASE WHEN pack_quantity = 0 THEN 'pack_zero' END
           ]) AS rule,
           product_id, sale_price, scraped_at
    FROM staged
)
WHERE rule IS NOT NULL
