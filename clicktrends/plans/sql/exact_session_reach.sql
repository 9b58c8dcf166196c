WITH l AS (
  SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder, TRY_CAST(line AS JSON) AS j,
         CAST(try_strptime(NULLIF(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}[^/]*$', 1), ''),
                           '%Y-%m-%d-%H-%M') AS DATE) AS day
  FROM june_lines WHERE json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's')),
f AS (SELECT folder, bool_or(json_exists(j, '$.publisher_id')) AS t, bool_or(json_exists(j, '$.ip_geo.publisher_id')) AS g FROM l GROUP BY 1),
p AS (SELECT day, j ->> '$.session' AS session,
             j ->> CASE WHEN t THEN '$.publisher_id' WHEN g THEN '$.ip_geo.publisher_id' ELSE '$.query.publisher_id' END AS id
      FROM l JOIN f USING (folder) WHERE day IS NOT NULL AND json_type(j, '$.session') = 'VARCHAR'),
c AS (SELECT day, session, coalesce(CASE WHEN length(id) > 6 THEN regexp_extract(id, '^(va-[0-9]{3}|VA-[0-9]{3})', 1) ELSE id END, 'null') AS id
      FROM p),
e AS (SELECT period, CAST(date_trunc(period, day) AS DATE) AS period_start, id, session
      FROM c, (VALUES ('day'), ('week'), ('month')) AS periods(period))
SELECT period, period_start, id AS publisher_id, CAST(count(DISTINCT session) AS DOUBLE) AS sessions FROM e GROUP BY ALL
UNION ALL
SELECT period, period_start, NULL, count(DISTINCT session) FROM e GROUP BY ALL
