-- BOTTOM and UTILITY champion pairs of one team: games, wins, win rate.
WITH r AS (SELECT DISTINCT matchId, puuid, teamPosition, teamId, championId, win
           FROM match_by_summoners WHERE teamPosition IN ('BOTTOM', 'UTILITY'))
SELECT b.championId AS bottomId, u.championId AS utilityId, count(*) AS games,
       count(*) FILTER (WHERE b.win) AS wins, count(*) FILTER (WHERE b.win) / count(*) AS win_rate
FROM r b JOIN r u ON b.matchId = u.matchId AND b.teamId = u.teamId
WHERE b.teamPosition = 'BOTTOM' AND u.teamPosition = 'UTILITY'
GROUP BY b.championId, u.championId
