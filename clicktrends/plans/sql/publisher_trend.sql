WITH tot AS (SELECT publisher_id, sum(total_clicks) AS total FROM clean_history GROUP BY 1),
win AS (SELECT publisher_id FROM (SELECT publisher_id, dense_rank() OVER (ORDER BY total DESC) AS rk FROM tot) WHERE rk <= 5),
series AS (SELECT publisher_id, CAST(date AS DATE) AS click_date, CAST(floor(sum(total_clicks) / 1000) AS BIGINT) AS x
           FROM clean_history WHERE date IS NOT NULL AND publisher_id IN (SELECT publisher_id FROM win) GROUP BY 1, 2),
k AS (SELECT j, exp(-(j * j) / 2.0) AS w FROM range(-4, 5) t(j)),
kn AS (SELECT j, w / sum(w) OVER () AS w FROM k),
s AS (SELECT publisher_id, click_date, x,
             row_number() OVER (PARTITION BY publisher_id ORDER BY click_date) - 1 AS i,
             count(*) OVER (PARTITION BY publisher_id) AS n FROM series),
taps AS (SELECT s.publisher_id, s.click_date, s.x, s.n, kn.w, ((s.i + kn.j) % (2 * s.n) + 2 * s.n) % (2 * s.n) AS q
         FROM s, kn)
SELECT t.publisher_id, t.click_date, t.x AS clicks_thousands, sum(t.w * s2.x) AS smoothed
FROM taps t JOIN s s2 ON s2.publisher_id = t.publisher_id AND s2.i = least(t.q, 2 * t.n - 1 - t.q)
GROUP BY t.publisher_id, t.click_date, t.x
