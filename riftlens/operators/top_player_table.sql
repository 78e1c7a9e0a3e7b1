-- The comparison export: eight cohort columns under display names.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300), cohort AS (SELECT DISTINCT * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster))
SELECT puuid, teamPosition AS "Position", gameLength AS "Game Length", win AS "Win", kda AS "KDA",
       totalDamageDealtToChampions AS "Damage", totalDamageTaken AS "Damage Taken",
       goldPerMinute AS "Gold"
FROM cohort
