WITH fields AS (
    SELECT msg_offset, batch_id, product_id, product_name, brand, j ->> 'unit' AS unit,
           CASE WHEN json_type(j, 'pack_quantity') LIKE '%BIGINT' THEN TRY_CAST(j ->> 'pack_quantity' AS INTEGER) END
               AS pack_quantity,
           sale_price, j ->> 'product_link' AS product_link,
           CASE WHEN route = 'data' THEN scraped_at
                WHEN regexp_full_match(j ->> 'timestamp', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(j ->> 'timestamp', '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM messages
    WHERE route IN ('data', 'eof')
)
SELECT * FROM (SELECT msg_offset, route FROM messages) LEFT JOIN fields USING (msg_offset)
