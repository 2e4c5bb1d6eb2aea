-- Per day, distinct non-null game names in code point order, joined with ', '.
WITH names AS (SELECT DISTINCT summary_date, game_name FROM casino_kpi WHERE summary_date IS NOT NULL)
SELECT summary_date, count(game_name) AS game_count,
       coalesce(string_agg(game_name, ', ' ORDER BY game_name), '') AS games
FROM names GROUP BY summary_date
