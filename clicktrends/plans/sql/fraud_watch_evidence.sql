WITH l AS (
  SELECT file_path, line_no, line, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
         CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's') THEN TRY_CAST(line AS JSON) END AS j
  FROM (SELECT file_path, line_no, line FROM landing_lines UNION ALL SELECT file_path, line_no, line FROM june_lines)
  WHERE NOT regexp_matches(line, '^[ \t\r\n]*$')),
f AS (SELECT folder, coalesce(bool_or(json_exists(j, '$.publisher_id')), false) AS t,
             coalesce(bool_or(json_exists(j, '$.ip_geo.publisher_id')), false) AS g FROM l GROUP BY 1),
p AS (SELECT l.*, j ->> CASE WHEN t THEN '$.publisher_id' WHEN g THEN '$.ip_geo.publisher_id' ELSE '$.query.publisher_id' END AS id
      FROM l JOIN f USING (folder)),
c AS (SELECT *, coalesce(CASE WHEN length(id) > 6 THEN regexp_extract(id, '^(va-[0-9]{3}|VA-[0-9]{3})', 1) ELSE id END, 'null') AS publisher_id
      FROM p)
SELECT publisher_id,
       CAST(try_strptime(NULLIF(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}[^/]*$', 1), ''),
                         '%Y-%m-%d-%H-%M') AS DATE) AS click_date, file_path, line_no, line
FROM c WHERE publisher_id IN (SELECT publisher_id FROM watched_publishers WHERE list_name = 'fraud_watch' AND publisher_id IS NOT NULL)
