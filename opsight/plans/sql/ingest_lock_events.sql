-- Typed lock-event rows of LOCK, DEADLOCK, TTIMEOUT and SDBL lines.
SELECT * FROM ({lock_events}) s
