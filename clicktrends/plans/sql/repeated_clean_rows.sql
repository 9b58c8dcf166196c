WITH c AS (SELECT publisher_id, file_creation_date, actual_file, total_clicks, path, date, count(*) AS copies
           FROM clean_history GROUP BY ALL)
SELECT path, count(*) FILTER (WHERE copies > 1) AS repeated_rows,
       CAST(sum(CASE WHEN copies > 1 THEN total_clicks * (copies - 1) ELSE 0 END) AS BIGINT) AS extra_clicks,
       bool_and(copies = 2) AS all_doubled
FROM c GROUP BY path HAVING count(*) FILTER (WHERE copies > 1) > 0
