-- Lane matchups per position: games, wins and win rate against each opponent.
WITH r AS (SELECT DISTINCT matchId, puuid, teamPosition, teamId, championId, win
           FROM match_by_summoners WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY'))
SELECT a.teamPosition, a.championId, b.championId AS opponentId, count(*) AS games,
       count(*) FILTER (WHERE a.win) AS wins, count(*) FILTER (WHERE a.win) / count(*) AS win_rate
FROM r a JOIN r b ON a.matchId = b.matchId AND a.teamPosition = b.teamPosition
                 AND a.teamId <> b.teamId
GROUP BY a.teamPosition, a.championId, b.championId
