SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
       count(*) FILTER (WHERE NOT regexp_matches(line, '^[ \t\r\n]*$')) AS clicks
FROM landing_lines GROUP BY file_path HAVING any_value(try_strptime(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}', 1), ''), '%Y-%m-%d-%H-%M')) IS NULL
