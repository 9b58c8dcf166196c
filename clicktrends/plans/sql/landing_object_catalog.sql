SELECT file_path, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       CAST(arg_max(size_bytes, [CAST(arrived_at AS VARCHAR), etag]) AS BIGINT) AS size_bytes,
       arg_max(etag, [CAST(arrived_at AS VARCHAR), etag]) AS etag,
       count(DISTINCT [CAST(arrived_at AS VARCHAR), etag]) AS deliveries
FROM landing_files GROUP BY 1
