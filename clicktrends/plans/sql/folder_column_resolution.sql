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
k AS (SELECT source_dir, unnest(list_filter(json_keys(j), lambda x: x NOT IN ('ip_geo', 'query'))) AS column_name, 'top' AS place, 0 AS ord FROM l WHERE j IS NOT NULL
      UNION ALL
      SELECT source_dir, unnest(json_keys(j, '$.ip_geo')), 'ip_geo', 1 FROM l WHERE json_type(j, '$.ip_geo') = 'OBJECT'
      UNION ALL
      SELECT source_dir, unnest(json_keys(j, '$.query')), 'query', 2 FROM l WHERE json_type(j, '$.query') = 'OBJECT'),
d AS (SELECT DISTINCT source_dir, column_name, place, ord FROM k)
SELECT source_dir, column_name, arg_min(place, ord) AS place, CAST(count(*) AS INTEGER) AS clashes FROM d GROUP BY 1, 2
