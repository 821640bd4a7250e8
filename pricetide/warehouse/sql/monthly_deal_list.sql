SELECT id, product_id, product_name, product_link, sale_price, scraped_at FROM wide_facts WHERE is_lowest_in_month
