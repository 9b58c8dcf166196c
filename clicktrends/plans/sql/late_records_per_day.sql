WITH l0 AS (
  SELECT file_path, line_no, line,
         regexp_extract(file_path, '([^/]+/[^/]+)/[^/]*$', 1) AS source_dir,
         regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
         CASE WHEN json_valid(line) AND regexp_matches(line, '\}[ \t\r\n]*$') THEN TRY_CAST(line AS JSON) END AS j0
  FROM landing_lines WHERE NOT regexp_matches(line, '^[ \t\r\n]*$')),
l AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j,
             try_strptime(NULLIF(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}', 1), ''),
                          '%Y-%m-%d-%H-%M') AS file_ts
      FROM l0),
t AS (SELECT CAST(file_ts AS DATE) AS click_date, file_ts,
             CASE WHEN regexp_matches(json_extract_string(j, '$.ts'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$')
                  THEN try_strptime(json_extract_string(j, '$.ts'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS rec_ts
      FROM l WHERE j IS NOT NULL AND file_ts IS NOT NULL)
SELECT click_date, count(*) AS records,
       count(*) FILTER (WHERE rec_ts < file_ts - INTERVAL 1 HOUR) AS late,
       max((epoch_us(file_ts) - epoch_us(rec_ts)) / 3.6e9) FILTER (WHERE rec_ts < file_ts - INTERVAL 1 HOUR) AS max_lag_hours
FROM t GROUP BY 1
