WITH tries AS (
    SELECT batch_id, time_bucket(INTERVAL 15 MINUTE, scheduled_at) AS tick FROM scrape_runs WHERE scheduled_at NOTNULL
),
unserved AS (
    SELECT tick, tick - row_number() OVER (ORDER BY tick) * INTERVAL 15 MINUTE AS stretch
    FROM (SELECT unnest(generate_series(min(tick), max(tick), INTERVAL 15 MINUTE)) AS tick FROM tries)
    WHERE tick NOT IN (SELECT tick FROM tries SEMI JOIN done_batches USING (batch_id))
)
SELECT min(tick) AS first_tick, max(tick) AS last_tick, count(DISTINCT tick) AS ticks,
       count(DISTINCT batch_id) AS failed_batches
FROM unserved LEFT JOIN tries USING (tick)
GROUP BY stretch
