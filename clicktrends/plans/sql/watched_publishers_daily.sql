WITH w AS (SELECT DISTINCT list_name, publisher_id FROM watched_publishers WHERE publisher_id IS NOT NULL)
SELECT w.list_name, w.publisher_id, CAST(c.date AS DATE) AS click_date, CAST(sum(c.total_clicks) AS BIGINT) AS total_clicks
FROM w JOIN clean_history c ON c.publisher_id = w.publisher_id GROUP BY 1, 2, 3
