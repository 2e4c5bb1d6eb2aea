-- Registration report table for 2024-01-15 with stored phone numbers.
SELECT d.profile_id AS player_id, d.registration_date AS trans_date_time,
       p.msisdn AS phone_number, substring(p.msisdn, 1, 3) AS phone_country
FROM player_dim d LEFT JOIN player_profile p ON d.profile_id = p.profile_id
WHERE CAST(d.registration_date AS DATE) = DATE '2024-01-15'
