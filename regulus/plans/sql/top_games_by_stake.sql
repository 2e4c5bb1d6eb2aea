-- Ten games with the highest stake per day; ties by name in code point order.
WITH stakes AS (
  SELECT summary_date, game_name, sum(total_bet_amt) AS stake_amt
  FROM casino_kpi WHERE summary_date IS NOT NULL AND game_name IS NOT NULL
  GROUP BY 1, 2 HAVING sum(total_bet_amt) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY summary_date ORDER BY stake_amt DESC, game_name ASC) AS rank
  FROM stakes
)
SELECT summary_date, CAST(rank AS INTEGER) AS rank, game_name, CAST(stake_amt AS DECIMAL(28,2)) AS stake_amt
FROM ranked WHERE rank <= 10
