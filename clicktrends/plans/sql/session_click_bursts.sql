WITH l AS (
  SELECT file_path, line_no, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
         try_strptime(NULLIF(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}[^/]*$', 1), ''),
                      '%Y-%m-%d-%H-%M') AS file_ts,
         TRY_CAST(line AS JSON) AS j
  FROM june_lines WHERE json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's')),
f AS (SELECT folder, bool_or(json_exists(j, '$.publisher_id')) AS pt, bool_or(json_exists(j, '$.ip_geo.publisher_id')) AS pg
      FROM l GROUP BY 1),
p AS (SELECT file_path, line_no, file_ts, CAST(json_extract(j, '$.click_id') AS BIGINT) AS click_id,
             json_extract_string(j, '$.session') AS session,
             CASE WHEN regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                  THEN try_strptime(json_extract_string(j, '$.ts'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts,
             json_extract_string(j, CASE WHEN pt THEN '$.publisher_id' WHEN pg THEN '$.ip_geo.publisher_id'
                                         ELSE '$.query.publisher_id' END) AS raw_id
      FROM l JOIN f USING (folder)
      WHERE json_type(j, '$.click_id') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.session') = 'VARCHAR'),
once AS (SELECT * FROM p WHERE ts IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY file_path, line_no) = 1),
c AS (SELECT CASE WHEN raw_id IS NULL THEN 'null'
                  WHEN length(raw_id) > 6 THEN regexp_extract(raw_id, '^(va-[0-9]{3}|VA-[0-9]{3})', 1)
                  ELSE raw_id END AS publisher_id, CAST(file_ts AS DATE) AS click_date, session, ts FROM once),
w AS (SELECT *, count(*) OVER (PARTITION BY publisher_id, click_date, session ORDER BY ts
                               RANGE BETWEEN CURRENT ROW AND INTERVAL 60 SECONDS FOLLOWING) AS n FROM c)
SELECT publisher_id, click_date, session, count(*) AS clicks, max(n) AS peak_clicks,
       arg_max(ts, (n, -epoch_us(ts))) AS peak_start
FROM w GROUP BY 1, 2, 3 HAVING max(n) >= 10
