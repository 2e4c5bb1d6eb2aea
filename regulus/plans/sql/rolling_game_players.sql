-- Distinct players per game over the last 1, 7 and 30 days, for every day of January 2024.
SELECT d.day, k.game_name,
       count(DISTINCT k.profile_id) FILTER (WHERE CAST(k.summary_date AS DATE) = d.day) AS players_1d,
       count(DISTINCT k.profile_id) FILTER (WHERE CAST(k.summary_date AS DATE) > d.day - 7) AS players_7d,
       count(DISTINCT k.profile_id) AS players_30d
FROM (SELECT CAST(unnest(range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY)) AS DATE) AS day) d
JOIN casino_kpi k ON CAST(k.summary_date AS DATE) BETWEEN d.day - 29 AND d.day
GROUP BY d.day, k.game_name
