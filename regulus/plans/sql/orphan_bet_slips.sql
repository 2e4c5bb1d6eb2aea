-- Slips whose bet is missing or null.
SELECT slip_id, bet_id, total_games, sport FROM bet_slip s
WHERE s.bet_id IS NULL OR NOT EXISTS (SELECT 1 FROM bet b WHERE b.bet_id = s.bet_id)
