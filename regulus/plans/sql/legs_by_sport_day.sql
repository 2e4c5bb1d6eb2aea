-- Per day of bet creation and sport: distinct bets, slips and legs.
SELECT CAST(b.created AS DATE) AS bet_day, s.sport, count(DISTINCT s.bet_id) AS bets,
       count(*) AS slips, CAST(sum(s.total_games) AS BIGINT) AS legs
FROM bet_slip s JOIN bet b ON b.bet_id = s.bet_id
WHERE b.created IS NOT NULL
GROUP BY 1, 2
