-- Every stored column of the roster cohort's participant rows.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300), cohort AS (SELECT DISTINCT * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster))
SELECT * FROM cohort
