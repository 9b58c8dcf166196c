SELECT CAST(date AS DATE) AS click_date, count(*) AS rows, count(DISTINCT [path, actual_file]) AS files,
       count(DISTINCT publisher_id) AS publishers, CAST(sum(total_clicks) AS BIGINT) AS clicks
FROM clean_history GROUP BY 1
