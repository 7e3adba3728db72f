-- Distinct lines of current-format log files, U+FFFD removed and trimmed.
SELECT host, file_path, line_no,
       regexp_replace(replace(any_value(line), chr(65533), ''), '^\s+|\s+$', '', 'g') AS line
FROM techlog_lines
WHERE regexp_matches(file_path, '\.log(\.gz)?$')
GROUP BY host, file_path, line_no
