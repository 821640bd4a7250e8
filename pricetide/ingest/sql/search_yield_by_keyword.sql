SELECT host, keyword, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 200 AND j IS NULL) AS unreadable,
       count(*) FILTER (j IS NOT NULL AND found = 0) AS no_results,
       count(*) FILTER (found > 0) AS with_results,
       sum(found)::BIGINT AS results,
       max(fetched_at) FILTER (found > 0) AS last_success_at
FROM (SELECT *, coalesce(len(results), 0) AS found FROM answers)
GROUP BY ALL
