-- Most games running at once per day and platform, counted at every start and at midnight.
WITH g AS (
    SELECT DISTINCT matchId, platformId, coalesce(gameStartTimestamp, gameCreation) AS s,
           coalesce(gameEndTimestamp, gameCreation + 1000 * gameDuration) AS e
    FROM match_result
), ok AS (SELECT *, s // 86400000 AS d FROM g WHERE e > s),
moments AS (
    SELECT DISTINCT platformId, d, s AS t FROM ok UNION SELECT DISTINCT platformId, d, d * 86400000 FROM ok
), running AS (
    SELECT m.platformId, m.d, m.t, count(o.matchId) AS n
    FROM moments m LEFT JOIN ok o ON o.platformId = m.platformId AND o.s <= m.t AND o.e > m.t GROUP BY ALL
)
SELECT DATE '1970-01-01' + d::INTEGER AS day, platformId,
       (SELECT count(*) FROM ok WHERE ok.platformId = r.platformId AND ok.d = r.d) AS games,
       max(n) AS peak, arg_max(t, n * 1e15 - t) AS peak_at
FROM running r GROUP BY d, platformId
