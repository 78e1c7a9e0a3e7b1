-- Per player and champion: games, wins, win rate, mean kda, share of games.
WITH r AS (SELECT DISTINCT matchId, puuid, championId, win, kda FROM match_by_summoners),
g AS (SELECT puuid, championId, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
             avg(kda) AS avg_kda FROM r GROUP BY 1, 2)
SELECT puuid, championId, games, wins, wins / games AS win_rate, avg_kda,
       games / sum(games) OVER (PARTITION BY puuid) AS share
FROM g
