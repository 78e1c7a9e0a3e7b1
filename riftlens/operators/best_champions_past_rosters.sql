-- Five best champions per position, from games that players began while they were among the newest 300 ladder rows.
WITH fetches AS (
    SELECT DISTINCT regDate FROM summoners
), rosters AS (
    SELECT f.regDate AS since, s.summonerId,
           row_number() OVER (PARTITION BY f.regDate ORDER BY s.regDate DESC, s.summonerId) AS place
    FROM fetches f JOIN summoners s ON s.regDate <= f.regDate
), heads AS (
    SELECT DISTINCT matchId, make_timestamp(gameCreation * 1000) AS began FROM match_result
), dated AS (
    SELECT matchId, (SELECT max(regDate) FROM fetches WHERE regDate <= began) AS since FROM heads
), cohort AS (
    SELECT DISTINCT ON (matchId, puuid) m.*
    FROM match_by_summoners m JOIN dated USING (matchId) JOIN summoners_puuid p USING (puuid)
    WHERE (since, p.id) IN (SELECT since, summonerId FROM rosters WHERE place <= 300)
), total AS (
    SELECT count(*) AS n_rows FROM cohort
), bans AS (
    SELECT bansChampionId, count(*) / ((SELECT n_rows FROM total) / 2.0) AS ban_rate
    FROM cohort WHERE bansChampionId IS NOT NULL GROUP BY bansChampionId
), pos AS (
    SELECT * FROM cohort WHERE teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
), n AS (
    SELECT teamPosition, count(*) AS n_pos FROM pos GROUP BY teamPosition
), names AS (
    SELECT teamPosition, championName, count(*) AS name_count
    FROM pos WHERE championName IS NOT NULL GROUP BY teamPosition, championName
), means AS (
    SELECT p.teamPosition, p.championId, avg(nm.name_count) AS "count",
           coalesce(avg(p.kda), 0) AS kda, avg(p.win::INTEGER) AS win,
           min(p.championName) AS championName
    FROM pos p JOIN names nm USING (teamPosition, championName)
    GROUP BY p.teamPosition, p.championId
), kept AS (
    SELECT m.*, m."count" / n.n_pos AS pick_rate, coalesce(b.ban_rate, 0) AS ban_rate
    FROM means m JOIN n USING (teamPosition)
    LEFT JOIN bans b ON b.bansChampionId = m.championId
    WHERE m."count" >= 30
), scaled AS (
    SELECT *,
        CASE WHEN max(kda) OVER w <> min(kda) OVER w
             THEN (kda - min(kda) OVER w) / (max(kda) OVER w - min(kda) OVER w) END AS scaled_kda,
        CASE WHEN max(win) OVER w <> min(win) OVER w
             THEN (win - min(win) OVER w) / (max(win) OVER w - min(win) OVER w) END AS scaled_win,
        CASE WHEN max(ban_rate) OVER w <> min(ban_rate) OVER w
             THEN (ban_rate - min(ban_rate) OVER w) / (max(ban_rate) OVER w - min(ban_rate) OVER w)
             END AS scaled_ban,
        CASE WHEN max(pick_rate) OVER w <> min(pick_rate) OVER w
             THEN (pick_rate - min(pick_rate) OVER w) / (max(pick_rate) OVER w - min(pick_rate) OVER w)
             END AS scaled_pick
    FROM kept WINDOW w AS (PARTITION BY teamPosition)
), scored AS (
    SELECT *, scaled_win * 4 + scaled_ban * 1 + scaled_pick * 4 + scaled_kda * 1 AS result
    FROM scaled
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY teamPosition
                                 ORDER BY result DESC NULLS LAST, win ASC, championId ASC) AS rnk
    FROM scored
)
SELECT teamPosition, CAST(rnk AS INTEGER) AS "rank", championId, championName, "count",
       round_even(kda * 10, 0) / 10 AS kda,
       round_even(win * 100 * 10, 0) / 10 AS win,
       round_even(pick_rate * 100 * 10, 0) / 10 AS pick_rate,
       round_even(ban_rate * 100 * 10, 0) / 10 AS ban_rate,
       scaled_kda, scaled_win, scaled_ban, scaled_pick, result
FROM ranked WHERE rnk <= 5
