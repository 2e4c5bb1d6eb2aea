-- Next serial and file name per job and day, 2023-12-01 to 2024-01-15, under the listing's main root.
WITH files AS (
  SELECT regexp_extract(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$', 1) AS root,
         regexp_extract(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$', 2) AS job_folder,
         regexp_extract(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$', 6) AS day_text,
         regexp_extract(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$', 8) AS zip_folder,
         regexp_extract(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$', 9) AS file_name
  FROM report_files
  WHERE regexp_matches(path, '^(.*)/Reports/([^/]+)/([0-9]{4})/([0-9]{2})_([A-Za-z]+)/([0-9]{8})/((Zip)/)?([^/]+)$')
), main_root AS (
  SELECT root FROM files GROUP BY root ORDER BY count(*) DESC, root LIMIT 1
), reports AS (
  SELECT job_folder, CAST(strptime(day_text, '%Y%m%d') AS DATE) AS report_date,
         regexp_extract(file_name, '^(.+)_([0-9]{3,})_([0-9]{8})\.xml$', 1) AS stem,
         CAST(regexp_extract(file_name, '^(.+)_([0-9]{3,})_([0-9]{8})\.xml$', 2) AS INTEGER) AS serial
  FROM files
  WHERE root = (SELECT root FROM main_root) AND zip_folder = ''
    AND regexp_matches(file_name, '^(.+)_([0-9]{3,})_([0-9]{8})\.xml$')
    AND regexp_extract(file_name, '^(.+)_([0-9]{3,})_([0-9]{8})\.xml$', 3) = day_text
), jobs(job, job_folder, stem) AS (
  VALUES ('casino', 'Online_Casino_Games', 'RRI_gameSummary'),
         ('fixed_odds', 'onlineFixedOddsBetting', 'RRI_gameSummary'),
         ('player_activity', 'playerActivity', 'playerActivity'),
         ('player_registration', 'playerRegistration', 'playerRegistration')
), days AS (
  SELECT CAST(range AS DATE) AS report_date FROM range(DATE '2023-12-01', DATE '2024-01-16', INTERVAL 1 DAY)
), asked AS (
  SELECT j.job, j.job_folder, j.stem, d.report_date,
         CAST(coalesce((SELECT max(serial) FROM reports r
                        WHERE r.job_folder = j.job_folder AND r.report_date = d.report_date AND r.stem = j.stem), 0) AS INTEGER) AS existing
  FROM jobs j CROSS JOIN days d
)
SELECT job, report_date,
       (SELECT root FROM main_root) || '/Reports/' || job_folder || '/' || strftime(report_date, '%Y') || '/'
         || strftime(report_date, '%m') || '_' || strftime(report_date, '%B') || '/' || strftime(report_date, '%Y%m%d') || '/' AS folder,
       existing AS existing_max_serial,
       existing + 1 AS next_serial,
       stem || '_' || CASE WHEN existing + 1 < 1000 THEN lpad(CAST(existing + 1 AS VARCHAR), 3, '0')
                           ELSE CAST(existing + 1 AS VARCHAR) END
            || '_' || strftime(report_date, '%Y%m%d') || '.xml' AS file_name
FROM asked
