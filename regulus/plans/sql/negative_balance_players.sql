-- Ledger pairs with a negative balance at the end of 2024-01-15.
SELECT profile_id, payment_method,
       CAST(sum(coalesce(deposit_amt, 0) - coalesce(withdrawal_amt, 0)) AS DECIMAL(29,2)) AS balance,
       max(summary_date) AS last_date
FROM cashier
WHERE summary_date <= DATE '2024-01-15'
GROUP BY profile_id, payment_method
HAVING sum(coalesce(deposit_amt, 0) - coalesce(withdrawal_amt, 0)) < 0
