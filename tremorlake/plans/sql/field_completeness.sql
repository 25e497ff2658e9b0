SELECT reporter AS net, field, count(*) AS row_count, count(*) - count(content) AS null_count,
       count(*) FILTER (content = '') AS empty_count
FROM (
    SELECT coalesce(net, 'unknown') AS reporter, COLUMNS(* EXCLUDE (report_id))::VARCHAR
    FROM quake_reports
) UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (reporter))))
GROUP BY reporter, field
