-- Daily ladder rank by league points, ties sharing a rank.
WITH d AS (SELECT CAST(regDate AS DATE) AS day, summonerId,
                  arg_max(leaguePoints, regDate) AS leaguePoints
           FROM summoners GROUP BY 1, 2)
SELECT day, summonerId, leaguePoints,
       CAST(rank() OVER (PARTITION BY day ORDER BY leaguePoints DESC) AS INTEGER) AS ladder_rank,
       count(*) OVER (PARTITION BY day) AS players
FROM d
