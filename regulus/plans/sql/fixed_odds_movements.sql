-- Sportsbook movements for 2024-01-15: cash and bonus wagers and wins, and refunds.
WITH s AS (
  SELECT CAST(summary_date AS DATE) AS summary_date,
         CAST(sum(cash_to) AS DECIMAL(28,2)) AS cw, CAST(sum(cash_payout) AS DECIMAL(28,2)) AS cp,
         CAST(sum(total_bonus_to) AS DECIMAL(28,2)) AS bw, CAST(sum(bonus_payout) AS DECIMAL(28,2)) AS bp,
         CAST(sum(cancelled_to) AS DECIMAL(28,2)) AS rf
  FROM sportsbook_kpi WHERE CAST(summary_date AS DATE) = DATE '2024-01-15' GROUP BY 1
)
SELECT summary_date, 1 AS seq, 'RRI_online' AS trans_class, 'RRI_wager' AS trans_type, 'RRI_realMoney' AS funds_type, cw AS trans_amt, 'XXX' AS currency_code FROM s
UNION ALL SELECT summary_date, 2, 'RRI_online', 'RRI_baseGameWin', 'RRI_realMoney', cp, 'XXX' FROM s
UNION ALL SELECT summary_date, 3, 'RRI_online', 'RRI_wager', 'RRI_bonusMoney', bw, 'XXX' FROM s
UNION ALL SELECT summary_date, 4, 'RRI_online', 'RRI_baseGameWin', 'RRI_bonusMoney', bp, 'XXX' FROM s
UNION ALL SELECT summary_date, 5, 'RRI_online', 'RRI_refund', 'RRI_realMoney', rf, 'XXX' FROM s
