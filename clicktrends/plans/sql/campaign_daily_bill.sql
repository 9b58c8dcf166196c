WITH l AS (
  SELECT file_path, line_no, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
         try_strptime(NULLIF(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}[^/]*$', 1), ''),
                      '%Y-%m-%d-%H-%M') AS file_ts,
         TRY_CAST(line AS JSON) AS j
  FROM june_lines WHERE json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{.*\}[ \t\r\n]*$', 's')),
f AS (SELECT folder,
             bool_or(json_exists(j, '$.campaign_id')) AS ct, bool_or(json_exists(j, '$.ip_geo.campaign_id')) AS cg,
             bool_or(json_exists(j, '$.cost_micros')) AS mt, bool_or(json_exists(j, '$.ip_geo.cost_micros')) AS mg
      FROM l GROUP BY 1),
p AS (SELECT l.*, json_extract(j, '$.click_id') AS id,
             json_extract(j, CASE WHEN ct THEN '$.campaign_id' WHEN cg THEN '$.ip_geo.campaign_id' ELSE '$.query.campaign_id' END) AS campaign,
             json_extract(j, CASE WHEN mt THEN '$.cost_micros' WHEN mg THEN '$.ip_geo.cost_micros' ELSE '$.query.cost_micros' END) AS cost
      FROM l JOIN f USING (folder) WHERE json_type(j, '$.click_id') IN ('BIGINT', 'UBIGINT')),
once AS (SELECT *, count(*) OVER (PARTITION BY CAST(id AS BIGINT)) AS sent FROM p
         QUALIFY row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY file_path, line_no) = 1)
SELECT CAST(file_ts AS DATE) AS click_date,
       CASE WHEN json_type(campaign) IN ('BIGINT', 'UBIGINT') THEN CAST(campaign AS BIGINT) END AS campaign_id,
       count(*) AS clicks,
       CAST(coalesce(sum(CASE WHEN json_type(cost) IN ('BIGINT', 'UBIGINT') THEN CAST(cost AS BIGINT) END), 0) AS BIGINT) AS cost_micros,
       CAST(sum(sent - 1) AS BIGINT) AS resent_lines
FROM once GROUP BY 1, 2
