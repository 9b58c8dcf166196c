WITH d AS (SELECT CAST(date AS DATE) AS click_date, publisher_id, CAST(sum(total_clicks) AS BIGINT) AS daily
           FROM clean_history GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY click_date ORDER BY daily DESC) AS BIGINT) AS day_rank FROM d)
SELECT * FROM r WHERE day_rank <= 5
