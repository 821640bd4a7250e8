SELECT hour_24, day_name, count(*) AS snapshots, count(*) FILTER (is_lowest_in_month) AS deals_count
FROM dated_facts
GROUP BY ALL
