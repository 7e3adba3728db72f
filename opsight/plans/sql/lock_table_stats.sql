-- Daily lock rollup per host and non-empty table.
SELECT host, event_date, table_name, count(*) AS locks,
       count(*) FILTER (WHERE event_type = 'DEADLOCK') AS deadlocks,
       count(*) FILTER (WHERE event_type = 'TTIMEOUT') AS timeouts,
       avg(lock_wait_time) AS avg_wait, max(lock_wait_time) AS max_wait,
       quantile_cont(lock_wait_time, 0.95) AS p95_wait, avg(lock_time) AS avg_hold, max(lock_time) AS max_hold,
       count(DISTINCT session_id) AS sessions, count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT user_name) AS users, 0.0 AS growth_rate
FROM ({lock_events}) e
WHERE table_name <> ''
GROUP BY ALL
