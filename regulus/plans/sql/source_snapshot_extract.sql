-- Rows per source table and partition day of the snapshot copy.
SELECT 'casino_kpi' AS table_name, summary_date AS partition_date, count(*) AS rows FROM casino_kpi GROUP BY 2
UNION ALL SELECT 'sportsbook_kpi', CAST(summary_date AS DATE), count(*) FROM sportsbook_kpi GROUP BY 2
UNION ALL SELECT 'cashier', summary_date, count(*) FROM cashier GROUP BY 2
UNION ALL SELECT 'bet', CAST(created AS DATE), count(*) FROM bet GROUP BY 2
UNION ALL SELECT 'player_dim', CAST(registration_date AS DATE), count(*) FROM player_dim GROUP BY 2
UNION ALL SELECT 'bet_slip', CAST(NULL AS DATE), count(*) FROM bet_slip
UNION ALL SELECT 'player_profile', CAST(NULL AS DATE), count(*) FROM player_profile
