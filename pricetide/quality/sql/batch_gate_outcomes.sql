SELECT batch_id, tries, published_at,
       CASE WHEN published_at IS NULL THEN 'not_published'
            WHEN completed_at IS NULL THEN 'never_done'
            WHEN completed_at <= published_at + INTERVAL 300 SECOND THEN 'passed'
            ELSE 'timed_out' END AS outcome,
       epoch_us(completed_at) - epoch_us(published_at) AS wait_micros
FROM (
    SELECT batch_id, count(DISTINCT try_number)::INTEGER AS tries, arg_max_null(finished_at, try_number) AS published_at
    FROM scrape_runs GROUP BY batch_id
)
LEFT JOIN done_batches USING (batch_id)
