-- Each roster player's position averages next to the position's top player.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300), cohort AS (SELECT DISTINCT ON (matchId, puuid) * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster)),
avgs AS (
    SELECT puuid, teamPosition, count(*) AS games,
       avg(gameLength::DOUBLE) AS avg_gameLength,
       avg(win::INTEGER) AS avg_win,
       avg(kda::DOUBLE) AS avg_kda,
       avg(totalDamageDealtToChampions::DOUBLE) AS avg_totalDamageDealtToChampions,
       avg(totalDamageTaken::DOUBLE) AS avg_totalDamageTaken,
       avg(goldPerMinute::DOUBLE) AS avg_goldPerMinute
    FROM cohort WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY') GROUP BY puuid, teamPosition
), top AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY teamPosition
                                     ORDER BY avg_win DESC, games DESC, puuid ASC) AS rn
        FROM avgs) WHERE rn = 1
)
SELECT a.puuid, a.teamPosition, a.games, a.puuid = t.puuid AS is_top,
       a.avg_gameLength, a.avg_win, a.avg_kda, a.avg_totalDamageDealtToChampions, a.avg_totalDamageTaken, a.avg_goldPerMinute,
       a.avg_gameLength - t.avg_gameLength AS diff_gameLength, a.avg_win - t.avg_win AS diff_win, a.avg_kda - t.avg_kda AS diff_kda, a.avg_totalDamageDealtToChampions - t.avg_totalDamageDealtToChampions AS diff_totalDamageDealtToChampions, a.avg_totalDamageTaken - t.avg_totalDamageTaken AS diff_totalDamageTaken, a.avg_goldPerMinute - t.avg_goldPerMinute AS diff_goldPerMinute
FROM avgs a JOIN top t USING (teamPosition)
