-- Final snapshot after merging 2024-01-10 to 2024-01-15: the ledger balances as of 2024-01-15.
SELECT profile_id, payment_method,
       CAST(sum(coalesce(deposit_amt, 0)) AS DECIMAL(28,2)) AS deposits,
       CAST(sum(coalesce(withdrawal_amt, 0)) AS DECIMAL(28,2)) AS withdrawals,
       CAST(sum(coalesce(deposit_amt, 0)) - sum(coalesce(withdrawal_amt, 0)) AS DECIMAL(29,2)) AS balance
FROM cashier
WHERE summary_date <= DATE '2024-01-15'
GROUP BY profile_id, payment_method
