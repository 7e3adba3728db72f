-- Session events: every line starting with a real yyyyMMdd HH:mm:ss.SSS timestamp.
SELECT host, file_path, line_no,
       CAST(ts AS DATE) AS event_date, CAST(hour(ts) AS INTEGER) AS event_hour,
       CAST(minute(ts) AS INTEGER) AS event_minute, ts AS event_datetime,
       coalesce(try_cast(nullif(regexp_extract(line, 'session=(\d+)', 1), '') AS BIGINT), 0) AS session_id,
       left(regexp_extract(line, 'userName="([^"]*)"', 1), 100) AS user_name,
       left(regexp_extract(line, 'computerName="([^"]*)"', 1), 100) AS computer_name,
       left(regexp_extract(line, 'processName=([^,]+)', 1), 50) AS process_name,
       left(regexp_extract(line, 'app-id="([^"]*)"', 1), 50) AS app_name,
       coalesce(try_cast(nullif(regexp_extract(line, 'duration=(\d+)', 1), '') AS BIGINT), 0) AS duration,
       coalesce(try_cast(nullif(regexp_extract(line, 'lockWaitTime=(\d+)', 1), '') AS BIGINT), 0) AS lock_wait_time,
       coalesce(try_cast(nullif(regexp_extract(line, 'lockTime=(\d+)', 1), '') AS BIGINT), 0) AS lock_time,
       CASE WHEN contains(lower(line), 'deadlock') THEN 1 ELSE 0 END AS is_deadlock,
       CASE WHEN contains(lower(line), 'exception') OR contains(lower(line), 'error') THEN 1 ELSE 0 END AS is_exception,
       CASE WHEN contains(lower(line), 'ttimeout') THEN 1 ELSE 0 END AS is_timeout,
       left(line, 1000) AS raw_line
FROM (
  SELECT *, try_strptime(nullif(regexp_extract(line, '^(\d{8} \d{2}:\d{2}:\d{2}\.\d{3})', 1), ''),
                         '%Y%m%d %H:%M:%S.%g') AS ts
  FROM ({log_lines}) l
) p
WHERE ts IS NOT NULL
