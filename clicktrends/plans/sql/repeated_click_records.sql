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
k AS (SELECT file_path, line, CAST(json_extract(j, '$.click_id') AS BIGINT) AS click_id FROM l
      WHERE json_type(j, '$.click_id') IN ('BIGINT', 'UBIGINT'))
SELECT click_id, count(*) AS copies, count(DISTINCT file_path) AS objects, count(DISTINCT line) = 1 AS identical
FROM k GROUP BY 1 HAVING count(*) >= 2
