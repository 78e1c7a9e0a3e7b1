-- Day-by-day league points with the change since the previous listed day.
WITH d AS (SELECT CAST(regDate AS DATE) AS day, summonerId,
                  arg_max(leaguePoints, regDate) AS leaguePoints
           FROM summoners GROUP BY 1, 2)
SELECT summonerId, day, leaguePoints, lag(day) OVER w AS previous_day,
       leaguePoints - lag(leaguePoints) OVER w AS lp_change
FROM d WINDOW w AS (PARTITION BY summonerId ORDER BY day)
