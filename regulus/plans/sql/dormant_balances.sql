-- Players with a non-zero balance at 2024-01-15 and no ledger row in the 90 days before.
SELECT profile_id,
       CAST(sum(coalesce(deposit_amt, 0) - coalesce(withdrawal_amt, 0)) AS DECIMAL(29,2)) AS balance,
       max(summary_date) AS last_date
FROM cashier
WHERE profile_id IS NOT NULL AND summary_date <= DATE '2024-01-15'
GROUP BY profile_id
HAVING sum(coalesce(deposit_amt, 0) - coalesce(withdrawal_amt, 0)) <> 0
   AND max(summary_date) <= DATE '2024-01-15' - INTERVAL 90 DAY
