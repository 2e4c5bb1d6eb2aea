-- Sportsbook report table for every day from 2023-10-01 to 2024-01-31: KPI totals per day, legs from that day's bets.
WITH kpi AS (
  SELECT CAST(summary_date AS DATE) AS summary_date,
         count(DISTINCT profile_id) AS player_cnt,
         sum(total_bet_qty) AS bets_placed_cnt,
         sum(total_to) AS stake_amt, sum(free_to) AS free_stake_amt,
         sum(cancelled_to) AS refund_amt, sum(total_payout) AS base_win_amt,
         sum(withheld_tax) AS tax_player_income_amt, sum(ggr) AS revenue_amt,
         sum(cash_to) AS cash_wager_amt, sum(cash_payout) AS cash_win_amt,
         sum(total_bonus_to) AS bonus_wager_amt, sum(bonus_payout) AS bonus_win_amt
  FROM sportsbook_kpi
  WHERE CAST(summary_date AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-01-31'
  GROUP BY 1
), legs AS (
  SELECT CAST(b.created AS DATE) AS bet_day, sum(s.total_games) AS legs
  FROM bet b JOIN bet_slip s ON b.bet_id = s.bet_id
  WHERE CAST(b.created AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-01-31'
  GROUP BY 1
)
SELECT k.summary_date, k.player_cnt,
       CAST(k.bets_placed_cnt AS BIGINT) AS bets_placed_cnt,
       CAST(l.legs AS BIGINT) AS games_played_cnt,
       CAST(stake_amt AS DECIMAL(28,2)) AS stake_amt,
       CAST(free_stake_amt AS DECIMAL(28,2)) AS free_stake_amt,
       CAST(refund_amt AS DECIMAL(28,2)) AS refund_amt,
       CAST(base_win_amt AS DECIMAL(28,2)) AS base_win_amt,
       CAST(tax_player_income_amt AS DECIMAL(28,2)) AS tax_player_income_amt,
       CAST(revenue_amt AS DECIMAL(28,2)) AS revenue_amt,
       CAST(cash_wager_amt AS DECIMAL(28,2)) AS cash_wager_amt,
       CAST(cash_win_amt AS DECIMAL(28,2)) AS cash_win_amt,
       CAST(bonus_wager_amt AS DECIMAL(28,2)) AS bonus_wager_amt,
       CAST(bonus_win_amt AS DECIMAL(28,2)) AS bonus_win_amt
FROM kpi k LEFT JOIN legs l ON k.summary_date = l.bet_day
