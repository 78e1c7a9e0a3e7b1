-- Champion win rate per patch and its change since the previous patch.
WITH r AS (SELECT DISTINCT matchId, puuid, championId, win FROM match_by_summoners),
h AS (SELECT DISTINCT matchId, array_to_string(string_split(gameVersion, '.')[1:2], '.') AS patch FROM match_result),
g AS (SELECT h.patch, r.championId, count(*) AS games, count(*) FILTER (WHERE r.win) AS wins
      FROM r JOIN h USING (matchId) GROUP BY 1, 2),
w AS (SELECT *, wins / games AS win_rate FROM g)
SELECT patch, championId, games, wins, win_rate, lag(patch) OVER o AS previous_patch,
       win_rate - lag(win_rate) OVER o AS win_rate_change
FROM w WINDOW o AS (PARTITION BY championId, patch IS NULL
                    ORDER BY TRY_CAST(string_split(patch, '.')[1] AS INTEGER),
                             TRY_CAST(string_split(patch, '.')[2] AS INTEGER), patch)
