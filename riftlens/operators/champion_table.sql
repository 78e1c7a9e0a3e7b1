-- The roster cohort narrowed to the ranking's columns.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300)
SELECT DISTINCT matchId, puuid, championId, championName, teamPosition, individualPosition,
       playedChampSelectPosition, kda, win, lane, bansChampionId
FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster)
