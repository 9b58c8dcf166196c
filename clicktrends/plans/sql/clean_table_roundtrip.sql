SELECT publisher_id,
       CASE WHEN regexp_matches(file_creation_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
            THEN try_strptime(file_creation_date, '%Y-%m-%d %H:%M') END AS file_ts,
       actual_file AS file_name, total_clicks, path AS source_dir, CAST(date AS DATE) AS click_date
FROM clean_history
