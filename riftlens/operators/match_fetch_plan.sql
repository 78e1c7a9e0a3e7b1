-- Listed match ids neither stored nor fetched, with request paths.
WITH d AS (SELECT DISTINCT kind, key, status, body, fetched_at FROM api_responses
           WHERE kind = 'match_ids' AND status = 200 AND body IS NOT NULL),
j AS (SELECT key, fetched_at,
             CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                  THEN from_json(body, '["VARCHAR"]') END AS ids
      FROM d),
l AS (SELECT DISTINCT key AS puuid, fetched_at, CAST(i - 1 AS INTEGER) AS position, ids[i] AS matchId
      FROM (SELECT key, fetched_at, ids, generate_subscripts(ids, 1) AS i FROM j WHERE ids IS NOT NULL)),
g AS (SELECT matchId, count(DISTINCT puuid) AS listed_by, min(fetched_at) AS first_listed_at
      FROM l WHERE matchId IS NOT NULL AND matchId <> '' GROUP BY matchId)
SELECT matchId, listed_by, first_listed_at, '/' || matchId AS path FROM g
WHERE matchId NOT IN (SELECT matchId FROM match_result WHERE matchId IS NOT NULL)
  AND matchId NOT IN (SELECT key FROM api_responses
                      WHERE kind = 'match' AND status IN (200, 404) AND key IS NOT NULL)
