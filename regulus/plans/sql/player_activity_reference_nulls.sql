-- Activity report for 2024-01-15 where a period whose deposit or withdrawal total is null has balance 0.
WITH pos AS (
  SELECT profile_id, payment_method,
    coalesce(sum(CASE WHEN summary_date <= DATE '2024-01-14' THEN deposit_amt END)
           - sum(CASE WHEN summary_date <= DATE '2024-01-14' THEN withdrawal_amt END), 0) AS opening_balance,
    coalesce(sum(CASE WHEN summary_date <= DATE '2024-01-15' THEN deposit_amt END)
           - sum(CASE WHEN summary_date <= DATE '2024-01-15' THEN withdrawal_amt END), 0) AS closing_balance,
    coalesce(sum(CASE WHEN summary_date = DATE '2024-01-15' THEN coalesce(deposit_amt, 0) END), 0) AS deposit_amt,
    coalesce(sum(CASE WHEN summary_date = DATE '2024-01-15' THEN coalesce(withdrawal_amt, 0) END), 0) AS withdrawal_amt,
    bool_or(summary_date = DATE '2024-01-15') AS active
  FROM cashier
  GROUP BY profile_id, payment_method
)
SELECT p.profile_id, p.payment_method, d.registration_date,
       CAST(opening_balance AS DECIMAL(29,2)) AS opening_balance,
       CAST(closing_balance AS DECIMAL(29,2)) AS closing_balance,
       CAST(deposit_amt AS DECIMAL(28,2)) AS deposit_amt,
       CAST(withdrawal_amt AS DECIMAL(28,2)) AS withdrawal_amt,
       CASE WHEN active THEN DATE '2024-01-15' ELSE CAST(d.registration_date AS DATE) END AS activity_date
FROM pos p LEFT JOIN player_dim d ON p.profile_id = d.profile_id
