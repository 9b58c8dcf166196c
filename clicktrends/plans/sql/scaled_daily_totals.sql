SELECT publisher_id, CAST(date AS DATE) AS click_date, CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
       CAST(floor(sum(total_clicks) / 1000) AS BIGINT) AS thousands
FROM clean_history WHERE date IS NOT NULL GROUP BY 1, 2
