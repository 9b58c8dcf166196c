WITH t AS (SELECT file_path, regexp_matches(line, '^[ \t\r\n]*$') AS blank,
                  json_valid(line) AND regexp_matches(line, '\}[ \t\r\n]*$') AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT' AS obj
           FROM landing_lines)
SELECT file_path, count(*) FILTER (WHERE NOT blank AND NOT coalesce(obj, false)) AS malformed,
       count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE NOT blank) AS clicks
FROM t GROUP BY 1 HAVING count(*) FILTER (WHERE NOT blank AND NOT coalesce(obj, false)) > 0 OR count(*) FILTER (WHERE blank) > 0
