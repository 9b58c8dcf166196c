WITH listed AS (
  SELECT file_path, size_bytes AS listed_bytes FROM landing_files
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, etag DESC NULLS LAST, size_bytes DESC) = 1),
landed AS (SELECT file_path, CAST(sum(strlen(line) + 1) AS BIGINT) AS landed_bytes FROM landing_lines GROUP BY 1)
SELECT file_path, listed_bytes, coalesce(landed_bytes, 0) AS landed_bytes,
       CASE WHEN listed_bytes IS NULL THEN 'unlisted'
            WHEN listed_bytes = 0 AND coalesce(landed_bytes, 0) = 0 THEN 'empty'
            WHEN landed_bytes IS NULL THEN 'missing'
            WHEN listed_bytes = landed_bytes THEN 'complete' ELSE 'different' END AS status
FROM listed FULL JOIN landed USING (file_path)
