WITH c AS (SELECT file_path, count(*) AS n FROM landing_lines WHERE NOT regexp_matches(line, '^[ \t\r\n]*$') GROUP BY 1),
a AS (SELECT file_path, min(arrived_at) AS arrived_at FROM landing_files GROUP BY 1),
d AS (SELECT CAST(try_strptime(NULLIF(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}[^/]*$', 1), ''),
                               '%Y-%m-%d-%H-%M') AS DATE) AS click_date, CAST(arrived_at AS DATE) AS known, n
      FROM c JOIN a USING (file_path)),
g AS (SELECT click_date, CAST(known - click_date AS INTEGER) AS days_after, CAST(sum(n) AS BIGINT) AS new_clicks
      FROM d WHERE click_date IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(new_clicks) OVER (PARTITION BY click_date ORDER BY days_after) AS BIGINT) AS known_clicks,
       known_clicks / sum(new_clicks) OVER (PARTITION BY click_date) AS known_share
FROM g
