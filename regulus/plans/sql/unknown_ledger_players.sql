-- Cashier players missing from the player dimension.
SELECT c.profile_id, count(*) AS rows,
       CAST(sum(coalesce(deposit_amt, 0)) AS DECIMAL(28,2)) AS deposits,
       CAST(sum(coalesce(withdrawal_amt, 0)) AS DECIMAL(28,2)) AS withdrawals,
       min(summary_date) AS first_date, max(summary_date) AS last_date
FROM cashier c
WHERE c.profile_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM player_dim d WHERE d.profile_id = c.profile_id)
GROUP BY c.profile_id
