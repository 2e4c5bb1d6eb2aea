-- Player movements for 2024-01-15: a deposit and a withdrawal per ledger pair, zeros included.
WITH s AS (
  SELECT profile_id, payment_method,
    CAST(coalesce(sum(CASE WHEN summary_date = DATE '2024-01-15' THEN coalesce(deposit_amt, 0) END), 0) AS DECIMAL(28,2)) AS dep,
    CAST(coalesce(sum(CASE WHEN summary_date = DATE '2024-01-15' THEN coalesce(withdrawal_amt, 0) END), 0) AS DECIMAL(28,2)) AS wd
  FROM cashier GROUP BY profile_id, payment_method
)
SELECT profile_id, payment_method, 1 AS seq, 'RRI_online' AS trans_class, 'RRI_deposit' AS trans_type,
       'RRI_realMoney' AS funds_type, dep AS trans_amt, 'XXX' AS currency_code, payment_method AS activity_desc FROM s
UNION ALL
SELECT profile_id, payment_method, 2, 'RRI_online', 'RRI_withdrawal', 'RRI_realMoney', wd, 'XXX', payment_method FROM s
