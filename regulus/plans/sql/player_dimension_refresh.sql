-- Player dimension through 2024-01-15: first deposit and last activity, widened by ledger and play.
WITH days AS (
    SELECT profile_id, CAST(summary_date AS DATE) AS day, deposit_amt > 0 AS deposited FROM cashier
    UNION ALL SELECT profile_id, CAST(summary_date AS DATE), FALSE FROM casino_kpi
    UNION ALL SELECT profile_id, CAST(summary_date AS DATE), FALSE FROM sportsbook_kpi
), active AS (
    SELECT profile_id, min(day) FILTER (WHERE deposited) AS first_day, max(day) AS last_day
    FROM days WHERE profile_id IS NOT NULL AND day <= DATE '2024-01-15' GROUP BY profile_id
), joined AS (
    SELECT coalesce(p.profile_id, a.profile_id) AS profile_id, p.profile_id IS NULL AS added, p.registration_date,
           p.first_deposit_date AS old_first, p.last_activity_date AS old_last,
           least(p.first_deposit_date, a.first_day) AS first_deposit_date,
           greatest(p.last_activity_date, a.last_day) AS last_activity_date
    FROM player_dim p FULL JOIN active a ON p.profile_id = a.profile_id
)
SELECT profile_id, registration_date, first_deposit_date, last_activity_date,
       CASE WHEN added THEN 'new'
            WHEN first_deposit_date IS NOT DISTINCT FROM old_first AND last_activity_date IS NOT DISTINCT FROM old_last THEN 'same'
            ELSE 'changed' END AS change
FROM joined
