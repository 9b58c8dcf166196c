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
p AS (SELECT CAST(file_ts AS DATE) AS click_date,
             lower(CASE WHEN json_type(j, '$.ip_geo.country') = 'VARCHAR' THEN json_extract_string(j, '$.ip_geo.country') END) AS geo,
             lower(CASE WHEN json_type(j, '$.query.country') = 'VARCHAR' THEN json_extract_string(j, '$.query.country') END) AS qry
      FROM l WHERE j IS NOT NULL),
g AS (SELECT click_date, count(*) AS records, count(*) FILTER (WHERE geo IS NOT NULL AND qry IS NOT NULL) AS compared,
             count(*) FILTER (WHERE geo IS NOT NULL AND qry IS NOT NULL AND geo <> qry) AS mismatched
      FROM p GROUP BY 1)
SELECT *, CASE WHEN compared > 0 THEN mismatched / compared END AS mismatch_share FROM g
