-- One row per listed match id of each accepted id-list response.
WITH d AS (SELECT DISTINCT kind, key, status, body, fetched_at FROM api_responses
           WHERE kind = 'match_ids' AND status = 200 AND body IS NOT NULL),
j AS (SELECT key, fetched_at,
             CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                  THEN from_json(body, '["VARCHAR"]') END AS ids
      FROM d),
l AS (SELECT DISTINCT key AS puuid, fetched_at, CAST(i - 1 AS INTEGER) AS position, ids[i] AS matchId
      FROM (SELECT key, fetched_at, ids, generate_subscripts(ids, 1) AS i FROM j WHERE ids IS NOT NULL))
SELECT * FROM l
