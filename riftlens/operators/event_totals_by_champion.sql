-- Event totals per champion over the roster cohort.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300), cohort AS (SELECT DISTINCT ON (matchId, puuid) * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster))
SELECT championId, count(*) AS "count",
       sum(inhibitorKills)::BIGINT AS inhibitorKills, sum(turretKills)::BIGINT AS turretKills,
       sum(damagePerMinute) AS damagePerMinute, sum(visionScorePerMinute) AS visionScorePerMinute,
       count(*) FILTER (WHERE firstBloodKill) AS firstBloodKill, count(*) FILTER (WHERE firstTowerKill) AS firstTowerKill,
       sum(pentaKills)::BIGINT AS pentaKills, sum(soloKills)::BIGINT AS soloKills,
       sum(quickSoloKills)::BIGINT AS quickSoloKills, sum(soloBaronKills)::BIGINT AS soloBaronKills
FROM cohort GROUP BY championId
