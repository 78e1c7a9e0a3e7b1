-- Play sessions split by breaks of more than 30 minutes.
WITH r AS (SELECT DISTINCT matchId, puuid, championId, win FROM match_by_summoners),
h AS (SELECT DISTINCT matchId, gameCreation, gameDuration FROM match_result),
g AS (SELECT r.puuid, r.matchId, r.championId, r.win, h.gameCreation AS s,
             h.gameCreation + 1000 * h.gameDuration AS e
      FROM r JOIN h USING (matchId)),
f AS (SELECT *, CASE WHEN max(e) OVER (PARTITION BY puuid ORDER BY s, matchId
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                     THEN 1
                     WHEN s > max(e) OVER (PARTITION BY puuid ORDER BY s, matchId
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1800000
                     THEN 1 ELSE 0 END AS new_session FROM g),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY puuid ORDER BY s, matchId
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT puuid, min(s) AS session_start, max(e) AS session_end, count(*) AS games,
       count(*) FILTER (WHERE win) AS wins, count(DISTINCT championId) AS champions
FROM n GROUP BY puuid, sid
