WITH l AS (
  SELECT file_path, line_no, TRY_CAST(line AS JSON) AS j
  FROM (SELECT file_path, line_no, line FROM landing_lines UNION ALL SELECT file_path, line_no, line FROM june_lines)
  WHERE json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's')),
t AS (SELECT file_path, line_no, CAST(j ->> '$.click_id' AS BIGINT) AS id, try_strptime(j ->> '$.ts', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts
      FROM l WHERE json_type(j, '$.click_id') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.ts') = 'VARCHAR'),
x AS (SELECT date_trunc('minute', ts) AS m, count(*) AS n
      FROM (SELECT * FROM t WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, line_no) = 1) GROUP BY 1),
w AS (SELECT j, exp(-j * j / 2.0) / sum(exp(-j * j / 2.0)) OVER () AS w FROM range(-4, 5) AS r(j)),
r AS (SELECT m - j * INTERVAL 1 MINUTE AS m, sum(w * n) AS rate FROM x, w GROUP BY 1),
p AS (SELECT CAST(m AS DATE) AS click_date, max(rate) AS peak_rate, arg_min(m, (-round(rate, 6), m)) AS peak_minute FROM r GROUP BY 1)
SELECT click_date, CAST(sum(n) AS BIGINT) AS clicks, any_value(peak_rate) AS peak_rate, any_value(peak_minute) AS peak_minute
FROM x JOIN p ON click_date = CAST(x.m AS DATE) GROUP BY 1
