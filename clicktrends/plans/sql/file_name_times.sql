WITH p AS (SELECT DISTINCT file_path FROM landing_lines),
t AS (SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name, try_strptime(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}', 1), ''), '%Y-%m-%d-%H-%M') AS file_ts FROM p)
SELECT file_path, file_name, file_ts, strftime(file_ts, '%Y-%m-%d %H:%M') AS minute_label, CAST(file_ts AS DATE) AS click_date FROM t
