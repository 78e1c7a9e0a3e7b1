-- Per player and position: games, wins and mean measures.
WITH r AS (SELECT DISTINCT matchId, puuid, teamPosition, win, kills, deaths, assists,
                           damagePerMinute, goldPerMinute, visionScorePerMinute
           FROM match_by_summoners WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY'))
SELECT puuid, teamPosition, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       avg(kills::DOUBLE) AS avg_kills, avg(deaths::DOUBLE) AS avg_deaths,
       avg(assists::DOUBLE) AS avg_assists, avg(damagePerMinute) AS avg_damagePerMinute,
       avg(goldPerMinute) AS avg_goldPerMinute, avg(visionScorePerMinute) AS avg_visionScorePerMinute
FROM r GROUP BY puuid, teamPosition
