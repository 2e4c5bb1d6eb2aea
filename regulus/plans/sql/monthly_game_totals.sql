-- Casino totals per month and game with month subtotals and a grand total.
SELECT CASE GROUPING(month, game_name) WHEN 0 THEN 'game' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, game_name, count(DISTINCT profile_id) AS players,
       CAST(sum(total_bet_amt) AS DECIMAL(28,2)) AS stake_amt,
       CAST(sum(total_payout) AS DECIMAL(28,2)) AS base_win_amt,
       CAST(sum(withheld_tax_amt) AS DECIMAL(28,2)) AS tax_amt,
       CAST(sum(ggr) AS DECIMAL(28,2)) AS revenue_amt
FROM (SELECT CAST(date_trunc('month', summary_date) AS DATE) AS month, * EXCLUDE (summary_date)
      FROM casino_kpi WHERE summary_date IS NOT NULL)
GROUP BY ROLLUP (month, game_name)
