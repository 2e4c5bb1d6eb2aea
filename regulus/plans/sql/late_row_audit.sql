-- Per table and day: rows loaded (UTC date) more than one day after their summary date.
SELECT 'casino_kpi' AS table_name, summary_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > summary_date + INTERVAL 1 DAY) AS late_rows,
       CAST(coalesce(sum(total_bet_amt) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > summary_date + INTERVAL 1 DAY), 0) AS DECIMAL(28,2)) AS late_amount
FROM casino_kpi WHERE summary_date IS NOT NULL GROUP BY summary_date
UNION ALL
SELECT 'sportsbook_kpi', CAST(summary_date AS DATE), count(*),
       count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > CAST(summary_date AS DATE) + INTERVAL 1 DAY),
       CAST(coalesce(sum(total_to) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > CAST(summary_date AS DATE) + INTERVAL 1 DAY), 0) AS DECIMAL(28,2))
FROM sportsbook_kpi WHERE summary_date IS NOT NULL GROUP BY CAST(summary_date AS DATE)
UNION ALL
SELECT 'cashier', summary_date, count(*),
       count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > summary_date + INTERVAL 1 DAY),
       CAST(coalesce(sum(deposit_amt) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) > summary_date + INTERVAL 1 DAY), 0) AS DECIMAL(28,2))
FROM cashier WHERE summary_date IS NOT NULL GROUP BY summary_date
