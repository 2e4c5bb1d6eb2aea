-- Per table and day: revenue and cash/bonus split breaks and rows with a null money column.
SELECT 'casino_kpi' AS table_name, summary_date, count(*) AS rows,
       count(*) FILTER (WHERE ggr IS NOT NULL AND total_bet_amt IS NOT NULL AND total_payout IS NOT NULL
                        AND cancelled_bet_amt IS NOT NULL
                        AND ggr <> total_bet_amt - total_payout - cancelled_bet_amt) AS ggr_breaks,
       CAST(0 AS BIGINT) AS split_breaks,
       count(*) FILTER (WHERE total_bet_amt IS NULL OR total_payout IS NULL OR withheld_tax_amt IS NULL
                        OR cancelled_bet_amt IS NULL OR ggr IS NULL) AS null_measure_rows
FROM casino_kpi WHERE summary_date IS NOT NULL GROUP BY summary_date
UNION ALL
SELECT 'sportsbook_kpi', CAST(summary_date AS DATE), count(*),
       count(*) FILTER (WHERE ggr IS NOT NULL AND total_to IS NOT NULL AND total_payout IS NOT NULL
                        AND cancelled_to IS NOT NULL AND ggr <> total_to - total_payout - cancelled_to),
       count(*) FILTER (WHERE cash_to IS NOT NULL AND total_bonus_to IS NOT NULL
                        AND cash_payout IS NOT NULL AND bonus_payout IS NOT NULL
                        AND (total_to <> cash_to + total_bonus_to OR total_payout <> cash_payout + bonus_payout)),
       count(*) FILTER (WHERE total_to IS NULL OR free_to IS NULL OR cancelled_to IS NULL OR total_payout IS NULL
                        OR withheld_tax IS NULL OR cash_to IS NULL OR cash_payout IS NULL
                        OR total_bonus_to IS NULL OR bonus_payout IS NULL OR ggr IS NULL)
FROM sportsbook_kpi WHERE summary_date IS NOT NULL GROUP BY CAST(summary_date AS DATE)
