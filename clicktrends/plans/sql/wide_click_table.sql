WITH l AS (
  SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder_path, row_number() OVER () AS id,
         CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's') THEN TRY_CAST(line AS JSON) END AS j
  FROM (SELECT file_path, line FROM landing_lines UNION ALL SELECT file_path, line FROM june_lines)
  WHERE NOT regexp_matches(line, '^[ \t\r\n]*$')),
p AS (SELECT folder_path, id, 1 AS place, j AS o FROM l
      UNION ALL SELECT folder_path, id, 2, json_extract(j, '$.ip_geo') FROM l
      UNION ALL SELECT folder_path, id, 3, json_extract(j, '$.query') FROM l),
k AS (SELECT folder_path, id, place, o, unnest(json_keys(o)) AS name FROM p WHERE json_type(o) = 'OBJECT'),
e AS (SELECT folder_path, id, place, name, json_extract(o, '$."' || name || '"') AS v FROM k
      WHERE place > 1 OR name NOT IN ('ip_geo', 'query')),
c AS (SELECT * FROM e QUALIFY place = min(place) OVER (PARTITION BY folder_path, name)),
v AS (SELECT folder_path, id, name, json_type(v) AS t, v ->> '$' AS s FROM c WHERE json_type(v) <> 'NULL'),
types AS (
  SELECT name, CASE WHEN count(t) = 0 THEN 'STRING'
                    WHEN bool_and(t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s AS BIGINT) IS NOT NULL) THEN 'BIGINT'
                    WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) THEN 'DOUBLE'
                    WHEN bool_and(t = 'BOOLEAN') THEN 'BOOLEAN' ELSE 'STRING' END AS column_type
  FROM (SELECT DISTINCT name FROM e) LEFT JOIN v USING (name) GROUP BY 1),
folders AS (SELECT folder_path, count(*) AS clicks FROM l GROUP BY 1)
SELECT folder_path, types.name AS column_name, column_type, clicks, count(s) AS filled,
       count(DISTINCT CASE column_type WHEN 'DOUBLE' THEN CAST(CAST(s AS DOUBLE) AS VARCHAR) ELSE s END) AS distinct_values
FROM folders CROSS JOIN types LEFT JOIN v USING (folder_path, name)
GROUP BY ALL
