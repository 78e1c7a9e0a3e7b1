-- Share of each champion's games per position.
WITH r AS (SELECT DISTINCT matchId, puuid, championId, teamPosition FROM match_by_summoners
           WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')),
g AS (SELECT championId, teamPosition, count(*) AS games FROM r GROUP BY 1, 2)
SELECT championId, teamPosition, games, games / sum(games) OVER (PARTITION BY championId) AS share
FROM g
