-- Per registration month, players whose first deposit came within 1, 7 and 30 days.
WITH firsts AS (
  SELECT profile_id, min(summary_date) AS first_deposit
  FROM cashier WHERE deposit_amt > 0 GROUP BY profile_id
), players AS (
  SELECT d.profile_id, CAST(date_trunc('month', d.registration_date) AS DATE) AS month,
         CAST(f.first_deposit AS DATE) - CAST(d.registration_date AS DATE) AS lag
  FROM player_dim d LEFT JOIN firsts f ON d.profile_id = f.profile_id
  WHERE d.registration_date IS NOT NULL
)
SELECT month, count(*) AS registrations,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 1) AS within_1d,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 7) AS within_7d,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 30) AS within_30d,
       count(*) FILTER (WHERE lag IS NULL) AS never
FROM players GROUP BY month
