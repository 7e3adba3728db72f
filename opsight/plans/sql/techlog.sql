-- Legacy techlog rows: comma-separated lines with a time only; the date comes from the file name.
SELECT host, file_path, line_no,
       try_strptime(nullif(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '(\d{8})', 1), ''), '%Y%m%d')::DATE
         AS event_date,
       CASE WHEN colons >= 2 THEN try_cast(regexp_extract(head, '^(\d{2}):', 1) AS INTEGER) END AS hour,
       CASE WHEN colons >= 2 THEN try_cast(regexp_extract(head, '^\d{2}:(\d{2}):', 1) AS INTEGER) END AS minute,
       CASE WHEN colons >= 2 THEN try_cast(regexp_extract(head, ':(\d{2})\.', 1) AS INTEGER) END AS second,
       CASE WHEN colons >= 2 THEN try_cast(regexp_extract(head, '\.(\d{3})$', 1) AS INTEGER) END AS millisecond,
       try_cast(list_filter(tags, lambda t: t.k = 'duration')[-1].v AS BIGINT) AS duration,
       try_cast(list_filter(tags, lambda t: t.k = 'wait_time')[-1].v AS BIGINT) AS wait_time,
       try_cast(list_filter(tags, lambda t: t.k = 'lock_time')[-1].v AS BIGINT) AS lock_time,
       try_cast(list_filter(tags, lambda t: t.k = 'transaction')[-1].v AS BIGINT) AS transaction,
       try_cast(list_filter(tags, lambda t: t.k = 'connection')[-1].v AS BIGINT) AS connection,
       try_cast(list_filter(tags, lambda t: t.k = 'session')[-1].v AS BIGINT) AS session,
       list_filter(tags, lambda t: t.k = 'user')[-1].v AS "user",
       list_filter(tags, lambda t: t.k = 'computer')[-1].v AS computer,
       list_filter(tags, lambda t: t.k = 'app_id')[-1].v AS app_id,
       list_filter(tags, lambda t: t.k = 'context')[-1].v AS context,
       list_filter(tags, lambda t: t.k = 'dbms')[-1].v AS dbms,
       try_cast(list_filter(tags, lambda t: t.k = 'dbpid')[-1].v AS BIGINT) AS dbpid,
       list_filter(tags, lambda t: t.k = 'func')[-1].v AS func,
       line AS raw_line
FROM (
  SELECT *, parts[1] AS head, len(string_split(parts[1], ':')) - 1 AS colons,
         list_filter(list_transform(parts[2:], lambda p:
           CASE WHEN regexp_matches(p, 'duration=\d') THEN {'k': 'duration', 'v': regexp_extract(p, 'duration=(\d+)$', 1)}
                WHEN regexp_matches(p, 'waitTime=\d') THEN {'k': 'wait_time', 'v': regexp_extract(p, 'waitTime=(\d+)$', 1)}
                WHEN regexp_matches(p, 'lockTime=\d') THEN {'k': 'lock_time', 'v': regexp_extract(p, 'lockTime=(\d+)$', 1)}
                WHEN regexp_matches(p, 'transaction=\d') THEN {'k': 'transaction', 'v': regexp_extract(p, 'transaction=(\d+)$', 1)}
                WHEN regexp_matches(p, 'connection=\d') THEN {'k': 'connection', 'v': regexp_extract(p, 'connection=(\d+)$', 1)}
                WHEN regexp_matches(p, 'session=\d') THEN {'k': 'session', 'v': regexp_extract(p, 'session=(\d+)$', 1)}
                WHEN regexp_matches(p, 'user="[^"]*"') THEN {'k': 'user', 'v': regexp_extract(p, 'user="([^"]*)"', 1)}
                WHEN regexp_matches(p, 'computer="[^"]*"') THEN {'k': 'computer', 'v': regexp_extract(p, 'computer="([^"]*)"', 1)}
                WHEN regexp_matches(p, 'app-id="[^"]*"') THEN {'k': 'app_id', 'v': regexp_extract(p, 'app-id="([^"]*)"', 1)}
                WHEN regexp_matches(p, 'data="[^"]*"') THEN {'k': 'data', 'v': regexp_extract(p, 'data="([^"]*)"', 1)}
                WHEN regexp_matches(p, 'context="[^"]*"') THEN {'k': 'context', 'v': regexp_extract(p, 'context="([^"]*)"', 1)}
                WHEN regexp_matches(p, 'dbms="[^"]*"') THEN {'k': 'dbms', 'v': regexp_extract(p, 'dbms="([^"]*)"', 1)}
                WHEN regexp_matches(p, 'dbpid=\d') THEN {'k': 'dbpid', 'v': regexp_extract(p, 'dbpid=(\d+)$', 1)}
                WHEN regexp_matches(p, 'block="[^"]*"') THEN {'k': 'block', 'v': regexp_extract(p, 'block="([^"]*)"', 1)}
                WHEN regexp_matches(p, 'func="[^"]*"') THEN {'k': 'func', 'v': regexp_extract(p, 'func="([^"]*)"', 1)}
           END), lambda t: t IS NOT NULL) AS tags
  FROM (SELECT *, string_split(line, ',') AS parts FROM ({log_lines}) l) s
  WHERE len(parts) >= 5
) p
WHERE colons < 2
   OR (regexp_matches(head, '^\d{2}:\d{2}:\d{2}\.\d{3}$')
       AND CAST(substr(head, 1, 2) AS INTEGER) < 24 AND CAST(substr(head, 4, 2) AS INTEGER) < 60
       AND CAST(substr(head, 7, 2) AS INTEGER) < 60)
