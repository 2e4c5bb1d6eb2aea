-- Casino movements for 2024-01-15: a wager and a base-game win per game.
WITH s AS (
  SELECT summary_date, game_name, CAST(sum(total_bet_amt) AS DECIMAL(28,2)) AS stake_amt,
         CAST(sum(total_payout) AS DECIMAL(28,2)) AS base_win_amt
  FROM casino_kpi WHERE summary_date = DATE '2024-01-15' GROUP BY summary_date, game_name
)
SELECT summary_date, game_name, 1 AS seq, 'RRI_online' AS trans_class, 'RRI_wager' AS trans_type,
       'RRI_realMoney' AS funds_type, stake_amt AS trans_amt, 'XXX' AS currency_code FROM s
UNION ALL
SELECT summary_date, game_name, 2, 'RRI_online', 'RRI_baseGameWin', 'RRI_realMoney', base_win_amt, 'XXX' FROM s
