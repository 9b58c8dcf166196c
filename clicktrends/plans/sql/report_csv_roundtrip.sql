WITH t AS (SELECT publisher_id, sum(total_clicks) AS total FROM clean_history GROUP BY 1),
w AS (SELECT publisher_id FROM (SELECT publisher_id, dense_rank() OVER (ORDER BY total DESC) AS rk FROM t) WHERE rk <= 5)
SELECT publisher_id, CAST(date AS DATE) AS click_date, CAST(sum(total_clicks) AS BIGINT) AS total_clicks
FROM clean_history WHERE publisher_id IN (SELECT publisher_id FROM w)
GROUP BY 1, 2 ORDER BY publisher_id, click_date NULLS FIRST
