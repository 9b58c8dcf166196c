WITH p AS (SELECT file_path, min(arrived_at) AS first_arrival, count(DISTINCT [CAST(arrived_at AS VARCHAR), etag]) AS deliveries
           FROM landing_files GROUP BY 1),
t AS (SELECT *, try_strptime(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}', 1), ''), '%Y-%m-%d-%H-%M') AS file_ts FROM p)
SELECT file_path, file_ts, first_arrival, deliveries, (epoch_us(first_arrival) - epoch_us(file_ts)) / 6.0e7 AS lag_minutes FROM t
