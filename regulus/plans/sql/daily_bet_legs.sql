-- Per day of bet creation: bets, bets without slips, slips and legs.
WITH per_bet AS (
  SELECT b.bet_id, CAST(b.created AS DATE) AS bet_day,
         count(s.slip_id) AS slips, sum(s.total_games) AS legs
  FROM bet b LEFT JOIN bet_slip s ON b.bet_id = s.bet_id
  WHERE b.created IS NOT NULL
  GROUP BY b.bet_id, CAST(b.created AS DATE)
)
SELECT bet_day, count(*) AS bets, count(*) FILTER (WHERE slips = 0) AS bets_without_slip,
       CAST(sum(slips) AS BIGINT) AS slips, CAST(sum(legs) AS BIGINT) AS legs
FROM per_bet GROUP BY bet_day
