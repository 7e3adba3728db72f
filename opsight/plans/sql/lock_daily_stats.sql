-- Per host and date of the last 30 dates: lock counts and wait statistics.
SELECT host, event_date, count(*) AS locks,
       count(*) FILTER (WHERE event_type = 'DEADLOCK') AS deadlocks,
       count(*) FILTER (WHERE event_type = 'TTIMEOUT') AS timeouts,
       avg(lock_wait_time) AS avg_wait, max(lock_wait_time) AS max_wait,
       quantile_cont(lock_wait_time, 0.95) AS p95_wait
FROM ({lock_events}) e
WHERE event_date >= DATE '2025-11-30' - INTERVAL 30 DAY AND event_datetime <= TIMESTAMP '2025-11-30 23:59:59'
GROUP BY ALL
