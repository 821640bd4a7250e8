SELECT msg_offset, sale_price,
       concat_ws(chr(10),
                 '🚨 DEAL HOT: ' || coalesce(product_name, 'None'),
                 '🔖 Brand: ' || if(json_exists(j, 'brand'), coalesce(brand, 'None'), 'No Brand'),
                 '💰 Giá: ' || format('{:,}', sale_price) || 'đ',
                 '🔗 Link: ' || if(json_exists(j, 'product_link'), coalesce(j ->> 'product_link', 'None'), 'No Link'),
                 '⏰ Lúc: ' || coalesce(j ->> 'scraped_at', 'None')) AS message
FROM messages
WHERE route = 'data' AND sale_price < 300000 AND json_exists(j, 'product_name') AND json_exists(j, 'scraped_at')
