-- Per table and day: rows dated after the UTC day they were loaded.
SELECT 'casino_kpi' AS table_name, summary_date, count(*) AS rows,
       CAST(coalesce(sum(total_bet_amt), 0) AS DECIMAL(28,2)) AS amount
FROM casino_kpi WHERE summary_date > CAST(timezone('UTC', loaded_at) AS DATE) GROUP BY summary_date
UNION ALL
SELECT 'sportsbook_kpi', CAST(summary_date AS DATE), count(*), CAST(coalesce(sum(total_to), 0) AS DECIMAL(28,2))
FROM sportsbook_kpi WHERE CAST(summary_date AS DATE) > CAST(timezone('UTC', loaded_at) AS DATE)
GROUP BY CAST(summary_date AS DATE)
UNION ALL
SELECT 'cashier', summary_date, count(*), CAST(coalesce(sum(deposit_amt), 0) AS DECIMAL(28,2))
FROM cashier WHERE summary_date > CAST(timezone('UTC', loaded_at) AS DATE) GROUP BY summary_date
