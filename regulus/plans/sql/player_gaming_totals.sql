-- Per player, 2023-10-01 to 2024-01-31: casino and sportsbook stakes and wins, deposits, withdrawals.
WITH rows AS (
  SELECT profile_id, total_bet_amt AS casino_stake, total_payout AS casino_win, NULL AS sports_stake,
         NULL AS sports_win, NULL AS deposits, NULL AS withdrawals
  FROM casino_kpi WHERE summary_date BETWEEN DATE '2023-10-01' AND DATE '2024-01-31'
  UNION ALL
  SELECT profile_id, NULL, NULL, total_to, total_payout, NULL, NULL
  FROM sportsbook_kpi WHERE CAST(summary_date AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-01-31'
  UNION ALL
  SELECT profile_id, NULL, NULL, NULL, NULL, deposit_amt, withdrawal_amt
  FROM cashier WHERE summary_date BETWEEN DATE '2023-10-01' AND DATE '2024-01-31'
)
SELECT profile_id,
       CAST(coalesce(sum(casino_stake), 0) AS DECIMAL(28,2)) AS casino_stake,
       CAST(coalesce(sum(casino_win), 0) AS DECIMAL(28,2)) AS casino_win,
       CAST(coalesce(sum(sports_stake), 0) AS DECIMAL(28,2)) AS sports_stake,
       CAST(coalesce(sum(sports_win), 0) AS DECIMAL(28,2)) AS sports_win,
       CAST(coalesce(sum(deposits), 0) AS DECIMAL(28,2)) AS deposits,
       CAST(coalesce(sum(withdrawals), 0) AS DECIMAL(28,2)) AS withdrawals
FROM rows WHERE profile_id IS NOT NULL GROUP BY profile_id
