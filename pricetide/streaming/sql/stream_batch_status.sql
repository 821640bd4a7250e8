SELECT batch_id, count(*) FILTER (route = 'data') AS data_messages, count(*) FILTER (route = 'eof') AS markers,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CASE WHEN bool_or(route = 'eof') THEN 'DONE'
            WHEN (SELECT max(received_at) FROM price_messages) > min(received_at) + INTERVAL 300 SECOND THEN 'STALE'
            ELSE 'OPEN' END AS status
FROM messages
WHERE route IN ('data', 'eof') AND batch_id IS NOT NULL
GROUP BY batch_id
