-- Digit-only phone keys held by two or more players.
WITH keyed AS (
  SELECT profile_id, regexp_replace(msisdn, '[^0-9]', '', 'g') AS phone_key
  FROM player_profile WHERE msisdn IS NOT NULL
)
SELECT phone_key, count(DISTINCT profile_id) AS player_count,
       list_sort(list(DISTINCT profile_id)) AS profile_ids
FROM keyed WHERE phone_key <> ''
GROUP BY phone_key HAVING count(DISTINCT profile_id) >= 2
