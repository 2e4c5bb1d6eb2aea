-- Rows, distinct rows and rows missing a key column per source table.
SELECT 'casino_kpi' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM casino_kpi)) AS distinct_rows,
       count(*) FILTER (WHERE summary_date IS NULL OR profile_id IS NULL OR game_name IS NULL) AS null_key_rows FROM casino_kpi
UNION ALL
SELECT 'sportsbook_kpi', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM sportsbook_kpi)),
       count(*) FILTER (WHERE summary_date IS NULL OR profile_id IS NULL) FROM sportsbook_kpi
UNION ALL
SELECT 'bet', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM bet)),
       count(*) FILTER (WHERE bet_id IS NULL) FROM bet
UNION ALL
SELECT 'bet_slip', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM bet_slip)),
       count(*) FILTER (WHERE slip_id IS NULL OR bet_id IS NULL) FROM bet_slip
UNION ALL
SELECT 'cashier', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM cashier)),
       count(*) FILTER (WHERE profile_id IS NULL OR summary_date IS NULL OR payment_method IS NULL) FROM cashier
UNION ALL
SELECT 'player_dim', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM player_dim)),
       count(*) FILTER (WHERE profile_id IS NULL) FROM player_dim
UNION ALL
SELECT 'player_profile', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM player_profile)),
       count(*) FILTER (WHERE profile_id IS NULL) FROM player_profile
UNION ALL
SELECT 'report_files', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM report_files)),
       count(*) FILTER (WHERE path IS NULL) FROM report_files
