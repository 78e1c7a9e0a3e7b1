-- Sets of two to five champions that at least 30 teams hold, with their lift over chance.
WITH RECURSIVE t AS (
    SELECT matchId, teamId, championId, bool_or(coalesce(win, false)) OVER (PARTITION BY matchId, teamId) AS won
    FROM match_by_summoners
), picks AS (
    SELECT DISTINCT matchId, teamId, championId, won FROM t
), shares AS (
    SELECT championId, count(*) / (SELECT count(*) FROM (SELECT DISTINCT matchId, teamId FROM picks)) AS share
    FROM picks GROUP BY championId
), sets AS (
    SELECT matchId, teamId, won, [championId] AS ids, championId AS last, share AS chance FROM picks JOIN shares USING (championId)
    UNION ALL
    SELECT s.matchId, s.teamId, s.won, list_append(s.ids, p.championId), p.championId, s.chance * h.share
    FROM sets s JOIN picks p ON p.matchId = s.matchId AND p.teamId = s.teamId AND p.championId > s.last
    JOIN shares h ON h.championId = p.championId
    WHERE len(s.ids) < 5
)
SELECT array_to_string(ids, ',') AS champions, len(ids)::INT AS size, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE won) / count(*) AS win_rate,
       count(*) / (SELECT count(*) FROM (SELECT DISTINCT matchId, teamId FROM picks)) / min(chance) AS lift
FROM sets WHERE len(ids) >= 2
GROUP BY ids HAVING count(*) >= 30
