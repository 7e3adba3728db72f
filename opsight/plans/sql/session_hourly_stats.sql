-- Hourly session rollup per host.
WITH ev AS ({session_events}),
per_minute AS (
  SELECT host, event_date, event_hour, max(n) AS max_events_per_minute
  FROM (SELECT host, event_date, event_hour, event_minute, count(*) AS n FROM ev GROUP BY ALL) m
  GROUP BY ALL
)
SELECT e.host, e.event_date, e.event_hour, count(*) AS total_sessions,
       count(DISTINCT user_name) AS users, count(DISTINCT computer_name) AS computers,
       avg(duration) AS avg_duration, quantile_cont(duration, 0.95) AS p95_duration, max(duration) AS max_duration,
       avg(lock_wait_time) AS avg_wait, CAST(sum(lock_wait_time) AS BIGINT) AS total_wait,
       CAST(sum(is_deadlock) AS BIGINT) AS deadlocks, CAST(sum(is_exception) AS BIGINT) AS exceptions,
       CAST(sum(is_timeout) AS BIGINT) AS timeouts, count(*) / 60.0 AS avg_events_per_minute,
       any_value(p.max_events_per_minute) AS max_events_per_minute,
       CASE WHEN isodow(e.event_date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN e.event_hour BETWEEN 9 AND 18 THEN 1 ELSE 0 END AS is_work_hour
FROM ev e JOIN per_minute p USING (host, event_date, event_hour)
GROUP BY e.host, e.event_date, e.event_hour
