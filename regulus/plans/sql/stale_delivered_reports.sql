-- Delivered report days with source rows loaded after their latest file was written.
WITH files AS (
  SELECT regexp_extract(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$', 2) AS job_folder,
         CAST(strptime(regexp_extract(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$', 6), '%Y%m%d') AS DATE) AS report_date,
         modification_time
  FROM report_files
  WHERE path LIKE '%.xml'
    AND regexp_matches(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$')
), latest AS (
  SELECT job_folder, report_date, max(modification_time) AS latest_file_time FROM files GROUP BY 1, 2
), late AS (
  SELECT l.job_folder, l.report_date, l.latest_file_time, count(*) AS n
  FROM latest l JOIN casino_kpi k ON k.summary_date = l.report_date AND k.loaded_at > l.latest_file_time
  WHERE l.job_folder = 'Online_Casino_Games' GROUP BY 1, 2, 3
  UNION ALL
  SELECT l.job_folder, l.report_date, l.latest_file_time, count(*)
  FROM latest l JOIN sportsbook_kpi k ON CAST(k.summary_date AS DATE) = l.report_date AND k.loaded_at > l.latest_file_time
  WHERE l.job_folder = 'onlineFixedOddsBetting' GROUP BY 1, 2, 3
  UNION ALL
  SELECT l.job_folder, l.report_date, l.latest_file_time, count(*)
  FROM latest l JOIN cashier c ON c.summary_date <= l.report_date AND c.loaded_at > l.latest_file_time
  WHERE l.job_folder = 'playerActivity' GROUP BY 1, 2, 3
)
SELECT job_folder, report_date, latest_file_time, CAST(sum(n) AS BIGINT) AS late_rows
FROM late GROUP BY 1, 2, 3
