SELECT brand, date_day, count(*) AS snapshots, avg(unit_price) AS average_unit_price FROM wide_facts GROUP BY ALL
