-- First game, payment method and bet type per player: earliest date, then smallest text.
WITH players AS (
    SELECT profile_id FROM casino_kpi UNION SELECT profile_id FROM cashier UNION SELECT profile_id FROM bet
), games AS (
    SELECT profile_id, game_name, summary_date, row_number() OVER (PARTITION BY profile_id ORDER BY summary_date, game_name) AS n
    FROM casino_kpi WHERE game_name IS NOT NULL AND summary_date IS NOT NULL
), methods AS (
    SELECT profile_id, payment_method, summary_date, row_number() OVER (PARTITION BY profile_id ORDER BY summary_date, payment_method) AS n
    FROM cashier WHERE payment_method IS NOT NULL AND summary_date IS NOT NULL
), bets AS (
    SELECT profile_id, bet_type, created, row_number() OVER (PARTITION BY profile_id ORDER BY created, bet_type) AS n
    FROM bet WHERE bet_type IS NOT NULL AND created IS NOT NULL
)
SELECT p.profile_id, g.game_name AS first_game, g.summary_date AS first_game_date,
       m.payment_method AS first_method, m.summary_date AS first_method_date,
       b.bet_type AS first_bet_type, b.created AS first_bet_time
FROM players p
LEFT JOIN games g ON g.profile_id = p.profile_id AND g.n = 1
LEFT JOIN methods m ON m.profile_id = p.profile_id AND m.n = 1
LEFT JOIN bets b ON b.profile_id = p.profile_id AND b.n = 1
WHERE p.profile_id IS NOT NULL
