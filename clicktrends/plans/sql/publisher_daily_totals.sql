SELECT publisher_id, CAST(date AS DATE) AS click_date, CAST(sum(total_clicks) AS BIGINT) AS total_clicks
FROM clean_history GROUP BY 1, 2
