SELECT publisher_id, actual_file, path, total_clicks,
       CAST(sum(total_clicks) OVER (PARTITION BY publisher_id) AS BIGINT) AS publisher_total
FROM clean_history
