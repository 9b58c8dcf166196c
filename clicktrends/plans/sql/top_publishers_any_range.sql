WITH d AS (SELECT CAST(date AS DATE) AS day, publisher_id, sum(total_clicks) AS clicks FROM clean_history
           WHERE date IS NOT NULL GROUP BY ALL),
r AS (SELECT a.day AS first_day, b.day AS last_day
      FROM (SELECT DISTINCT day FROM d) a JOIN (SELECT DISTINCT day FROM d) b ON a.day <= b.day),
t AS (SELECT first_day, last_day, publisher_id, CAST(sum(clicks) AS BIGINT) AS total_clicks
      FROM r JOIN d ON d.day BETWEEN first_day AND last_day GROUP BY ALL)
SELECT *, dense_rank() OVER (PARTITION BY first_day, last_day ORDER BY total_clicks DESC) AS rank FROM t QUALIFY rank <= 5
