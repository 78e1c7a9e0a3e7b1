-- Win rate of teams by whether they took each first objective.
WITH r AS (SELECT DISTINCT matchId, puuid, teamId, win, firstBaron, firstDragon, firstInhibitor,
                           riftHerald FROM match_by_summoners),
t AS (SELECT DISTINCT 'firstBaron' AS objective, matchId, teamId, firstBaron AS took_first, win FROM r WHERE firstBaron IS NOT NULL
    UNION ALL SELECT DISTINCT 'firstDragon' AS objective, matchId, teamId, firstDragon AS took_first, win FROM r WHERE firstDragon IS NOT NULL
    UNION ALL SELECT DISTINCT 'firstInhibitor' AS objective, matchId, teamId, firstInhibitor AS took_first, win FROM r WHERE firstInhibitor IS NOT NULL
    UNION ALL SELECT DISTINCT 'riftHerald' AS objective, matchId, teamId, riftHerald AS took_first, win FROM r WHERE riftHerald IS NOT NULL)
SELECT objective, took_first, count(*) AS teams, count(*) FILTER (WHERE win) AS wins,
       count(*) FILTER (WHERE win) / count(*) AS win_rate
FROM t GROUP BY objective, took_first
