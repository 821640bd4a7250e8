SELECT *, CASE WHEN scraped_at IS NULL THEN 'no_time' WHEN scraped_at = mark THEN 'tied' ELSE 'older' END AS reason
FROM (
    SELECT id, scraped_at, time_bucket(INTERVAL 15 MINUTE, consumed_at) AS load_start,
           max(scraped_at) OVER (ORDER BY load_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
               AS mark
    FROM raw_price_events
)
WHERE mark IS NOT NULL AND (scraped_at > mark) IS NOT TRUE
