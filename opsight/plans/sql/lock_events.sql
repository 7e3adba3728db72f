-- Lock events: timestamped lines of type LOCK, DEADLOCK, TTIMEOUT or SDBL.
SELECT host, file_path, line_no,
       CAST(ts AS DATE) AS event_date, CAST(hour(ts) AS INTEGER) AS event_hour,
       CAST(minute(ts) AS INTEGER) AS event_minute, ts AS event_datetime, event_type,
       coalesce(try_cast(nullif(regexp_extract(line, 'session=(\d+)', 1), '') AS BIGINT), 0) AS session_id,
       coalesce(try_cast(nullif(regexp_extract(line, 'transaction=(\d+)', 1), '') AS BIGINT), 0) AS transaction_id,
       left(regexp_extract(line, 'userName="([^"]*)"', 1), 100) AS user_name,
       left(regexp_extract(line, 'processName=([^,]+)', 1), 50) AS process_name,
       left(regexp_extract(line, 'tableName="?([^",]+)"?', 1), 200) AS table_name,
       left(regexp_extract(line, 'lockType="?([^",]+)"?', 1), 20) AS lock_type,
       left(regexp_extract(line, 'lockMode="?([^",]+)"?', 1), 20) AS lock_mode,
       left(regexp_extract(line, 'lockName="?([^",]+)"?', 1), 200) AS lock_name,
       coalesce(try_cast(nullif(regexp_extract(line, 'lockWaitTime=(\d+)', 1), '') AS BIGINT), 0) AS lock_wait_time,
       coalesce(try_cast(nullif(regexp_extract(line, 'lockTime=(\d+)', 1), '') AS BIGINT), 0) AS lock_time,
       coalesce(try_cast(nullif(regexp_extract(line, 'dbpid=(\d+)', 1), '') AS BIGINT), 0) AS dbpid,
       '' AS raw_line
FROM (
  SELECT *, try_strptime(nullif(regexp_extract(line, '^(\d{8} \d{2}:\d{2}:\d{2}\.\d{3})', 1), ''),
                         '%Y%m%d %H:%M:%S.%g') AS ts,
         CASE WHEN regexp_extract(line, '^\d{8} \d{2}:\d{2}:\d{2}\.\d{3}[ ,]([A-Z_]+)', 1)
                   IN ('LOCK', 'DEADLOCK', 'TTIMEOUT', 'SDBL')
              THEN regexp_extract(line, '^\d{8} \d{2}:\d{2}:\d{2}\.\d{3}[ ,]([A-Z_]+)', 1)
              WHEN regexp_extract(line, ',([A-Z_]+),', 1) IN ('LOCK', 'DEADLOCK', 'TTIMEOUT', 'SDBL')
              THEN regexp_extract(line, ',([A-Z_]+),', 1) END AS event_type
  FROM ({log_lines}) l
) p
WHERE ts IS NOT NULL AND event_type IS NOT NULL
