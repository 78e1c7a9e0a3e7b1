-- Points won or lost between successive ladder entries, with the games that ended in between.
WITH e AS (SELECT DISTINCT summonerId, regDate, leaguePoints FROM summoners),
c AS (SELECT summonerId, regDate, lag(regDate) OVER w AS previous_regDate,
             leaguePoints - lag(leaguePoints) OVER w AS lp_change
      FROM e WINDOW w AS (PARTITION BY summonerId ORDER BY regDate)),
p AS (SELECT DISTINCT puuid, id FROM summoners_puuid),
h AS (SELECT DISTINCT matchId, coalesce(gameEndTimestamp, gameCreation + 1000 * gameDuration) AS ended
      FROM match_result),
g AS (SELECT p.id, m.win, make_timestamp(h.ended * 1000) AS ended
      FROM (SELECT DISTINCT matchId, puuid, win FROM match_by_summoners) m
      JOIN p ON m.puuid = p.puuid JOIN h ON m.matchId = h.matchId)
SELECT c.summonerId, c.regDate, c.previous_regDate, c.lp_change,
       CASE WHEN c.summonerId IN (SELECT id FROM p WHERE id IS NOT NULL) THEN count(g.id) END AS games,
       CASE WHEN c.summonerId IN (SELECT id FROM p WHERE id IS NOT NULL)
            THEN count(g.id) FILTER (WHERE g.win) END AS wins
FROM c LEFT JOIN g ON g.id = c.summonerId AND g.ended > c.previous_regDate AND g.ended <= c.regDate
WHERE c.previous_regDate IS NOT NULL
GROUP BY 1, 2, 3, 4
