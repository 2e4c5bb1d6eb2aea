-- Daily deposits and withdrawals per payment method.
SELECT summary_date, payment_method, count(*) AS rows, count(DISTINCT profile_id) AS players,
       CAST(sum(coalesce(deposit_amt, 0)) AS DECIMAL(28,2)) AS deposits,
       CAST(sum(coalesce(withdrawal_amt, 0)) AS DECIMAL(28,2)) AS withdrawals,
       CAST(sum(coalesce(deposit_amt, 0)) - sum(coalesce(withdrawal_amt, 0)) AS DECIMAL(29,2)) AS net
FROM cashier
WHERE summary_date IS NOT NULL
GROUP BY summary_date, payment_method
