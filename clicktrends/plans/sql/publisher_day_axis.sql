WITH d AS (SELECT DISTINCT publisher_id, CAST(date AS DATE) AS click_date FROM clean_history WHERE date IS NOT NULL)
SELECT publisher_id, list_sort(list(click_date)) AS days, CAST(count(*) AS INTEGER) AS n_days FROM d GROUP BY 1
UNION ALL
SELECT NULL, list_sort(list(DISTINCT click_date)), CAST(count(DISTINCT click_date) AS INTEGER) FROM d
