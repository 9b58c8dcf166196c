WITH cur AS (SELECT file_path, arg_max(size_bytes, [CAST(arrived_at AS VARCHAR), etag]) AS size_bytes FROM landing_files GROUP BY 1)
SELECT regexp_extract(file_path, '([^/]+/[^/]+)/[^/]*$', 1) AS source_dir, count(*) AS objects,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM cur GROUP BY 1
