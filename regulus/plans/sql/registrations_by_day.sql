-- Registrations per day and phone country prefix, 2023-10-01 to 2024-01-31.
SELECT CAST(d.registration_date AS DATE) AS registration_day,
       substring(p.msisdn, 1, 3) AS phone_country, count(*) AS players
FROM player_dim d LEFT JOIN player_profile p ON d.profile_id = p.profile_id
WHERE CAST(d.registration_date AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-01-31'
GROUP BY 1, 2
