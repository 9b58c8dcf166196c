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
f AS (SELECT source_dir,
             bool_or(coalesce(json_exists(j, '$.country'), false)) AS ht,
             bool_or(coalesce(json_exists(j, '$.ip_geo.country'), false)) AS hg,
             bool_or(coalesce(json_exists(j, '$.query.country'), false)) AS hq
      FROM l GROUP BY 1)
SELECT CAST(file_ts AS DATE) AS click_date,
       CASE WHEN f.ht THEN json_extract_string(j, '$.country')
            WHEN f.hg THEN json_extract_string(j, '$.ip_geo.country')
            WHEN f.hq THEN json_extract_string(j, '$.query.country') END AS country,
       count(*) AS clicks
FROM l JOIN f USING (source_dir) GROUP BY 1, 2
