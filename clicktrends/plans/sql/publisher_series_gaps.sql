WITH tot AS (SELECT publisher_id, sum(total_clicks) AS total FROM clean_history GROUP BY 1),
win AS (SELECT publisher_id FROM (SELECT publisher_id, dense_rank() OVER (ORDER BY total DESC) AS rk FROM tot) WHERE rk <= 5),
d AS (SELECT DISTINCT publisher_id, CAST(date AS DATE) AS click_date FROM clean_history
      WHERE date IS NOT NULL AND publisher_id IN (SELECT publisher_id FROM win)),
span AS (SELECT publisher_id, min(click_date) AS f, max(click_date) AS l FROM d GROUP BY 1),
cal AS (SELECT publisher_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM span)
SELECT publisher_id, missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.publisher_id = cal.publisher_id AND d.click_date = cal.missing_date)
