-- Stored matches whose header and participant rows disagree.
WITH h AS (SELECT DISTINCT matchId, queueId FROM match_result),
p AS (SELECT matchId, count(DISTINCT puuid) AS n FROM match_by_summoners GROUP BY matchId),
j AS (SELECT coalesce(h.matchId, p.matchId) AS matchId, h.matchId IS NOT NULL AS has_head,
             h.queueId, coalesce(p.n, 0) AS n
      FROM h FULL OUTER JOIN p ON h.matchId = p.matchId),
c AS (SELECT matchId, CASE WHEN NOT has_head THEN 'no_header'
                           WHEN queueId = 420 AND n = 0 THEN 'no_participants'
                           WHEN queueId = 420 AND n <> 10 THEN 'wrong_count' END AS problem,
             n AS participant_rows, queueId FROM j)
SELECT * FROM c WHERE problem IS NOT NULL
