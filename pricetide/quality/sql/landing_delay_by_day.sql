WITH days AS (
    SELECT consumed_at::DATE AS landed_on, count(*) AS events, count(*) FILTER (micros IS NULL) AS untimed,
           count(*) FILTER (micros < 0) AS from_future, count(*) FILTER (micros >= 301000000) AS over_timeout,
           list(micros // 1000000 ORDER BY micros) FILTER (micros >= 0) AS delays
    FROM (SELECT *, epoch_us(consumed_at) - epoch_us(scraped_at) AS micros FROM raw_price_events)
    GROUP BY 1
)
SELECT landed_on, events, untimed, from_future, delays[(len(delays) + 1) // 2] AS median_seconds,
       delays[(len(delays) * 95 + 99) // 100] AS p95_seconds, delays[-1] AS max_seconds, over_timeout
FROM days
