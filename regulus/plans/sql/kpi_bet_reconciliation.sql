-- Per day: bets counted by the sportsbook summary against bet rows.
WITH kpi AS (
  SELECT CAST(summary_date AS DATE) AS bet_day, sum(total_bet_qty) AS kpi_bets
  FROM sportsbook_kpi WHERE summary_date IS NOT NULL GROUP BY 1
), tab AS (
  SELECT CAST(created AS DATE) AS bet_day, count(*) AS table_bets
  FROM bet WHERE created IS NOT NULL GROUP BY 1
)
SELECT coalesce(k.bet_day, t.bet_day) AS bet_day,
       CAST(coalesce(k.kpi_bets, 0) AS BIGINT) AS kpi_bets,
       CAST(coalesce(t.table_bets, 0) AS BIGINT) AS table_bets,
       CAST(coalesce(k.kpi_bets, 0) - coalesce(t.table_bets, 0) AS BIGINT) AS difference
FROM kpi k FULL JOIN tab t ON k.bet_day = t.bet_day
