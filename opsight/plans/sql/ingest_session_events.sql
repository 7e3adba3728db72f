-- Typed session-event rows of every timestamped log line.
SELECT * FROM ({session_events}) s
