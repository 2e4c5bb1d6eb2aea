-- Balances of every ledger pair for each day of January 2024.
WITH pairs AS (SELECT DISTINCT profile_id, payment_method FROM cashier),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY)),
grid AS (SELECT * FROM pairs CROSS JOIN days)
SELECT g.profile_id, g.payment_method, g.d AS balance_date,
  CAST(coalesce(sum(CASE WHEN c.summary_date < g.d
       THEN coalesce(c.deposit_amt, 0) - coalesce(c.withdrawal_amt, 0) END), 0) AS DECIMAL(29,2)) AS opening_balance,
  CAST(coalesce(sum(CASE WHEN c.summary_date <= g.d
       THEN coalesce(c.deposit_amt, 0) - coalesce(c.withdrawal_amt, 0) END), 0) AS DECIMAL(29,2)) AS closing_balance,
  CAST(coalesce(sum(CASE WHEN c.summary_date = g.d THEN coalesce(c.deposit_amt, 0) END), 0) AS DECIMAL(28,2)) AS deposit_amt,
  CAST(coalesce(sum(CASE WHEN c.summary_date = g.d THEN coalesce(c.withdrawal_amt, 0) END), 0) AS DECIMAL(28,2)) AS withdrawal_amt
FROM grid g LEFT JOIN cashier c
  ON c.profile_id IS NOT DISTINCT FROM g.profile_id
 AND c.payment_method IS NOT DISTINCT FROM g.payment_method
 AND c.summary_date <= g.d
GROUP BY g.profile_id, g.payment_method, g.d
