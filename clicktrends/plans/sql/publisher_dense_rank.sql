WITH t AS (SELECT publisher_id, CAST(sum(total_clicks) AS BIGINT) AS total FROM clean_history GROUP BY 1)
SELECT publisher_id, total, CAST(dense_rank() OVER (ORDER BY total DESC) AS BIGINT) AS rank FROM t
