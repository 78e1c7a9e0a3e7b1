-- Per position and champion id: games, mean name count, pick rate, kda, win share.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300), cohort AS (SELECT DISTINCT ON (matchId, puuid) * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster)),
pos AS (SELECT * FROM cohort WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')),
n AS (SELECT teamPosition, count(*) AS n_pos FROM pos GROUP BY teamPosition),
names AS (SELECT teamPosition, championName, count(*) AS name_count
          FROM pos WHERE championName IS NOT NULL GROUP BY teamPosition, championName)
SELECT p.teamPosition, p.championId, min(p.championName) AS championName, count(*) AS games,
       avg(nm.name_count) AS "count", avg(nm.name_count) / any_value(n.n_pos) AS pick_rate,
       avg(p.kda) AS kda, avg(p.win::INTEGER) AS win
FROM pos p JOIN names nm USING (teamPosition, championName) JOIN n USING (teamPosition)
GROUP BY p.teamPosition, p.championId
