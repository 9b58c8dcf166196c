SELECT publisher_id, count(*) AS rows, count(DISTINCT [path, actual_file]) AS files
FROM clean_history GROUP BY 1
