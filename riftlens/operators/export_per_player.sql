-- Rows and distinct matches per exported player folder.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300), cohort AS (SELECT DISTINCT * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster))
SELECT puuid, count(*) AS "rows", count(DISTINCT matchId) AS matches FROM cohort GROUP BY puuid
