SELECT date_trunc('month', consumed_at)::DATE AS month, json_key,
       CASE coalesce(json_type(raw_data, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')), 'absent')
           WHEN 'absent' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS events, min(consumed_at) AS first_consumed_at
FROM (
    SELECT *, unnest((SELECT list_distinct(flatten(list(DISTINCT json_keys(raw_data)))) FROM raw_price_events))
        AS json_key
    FROM raw_price_events
)
GROUP BY ALL
