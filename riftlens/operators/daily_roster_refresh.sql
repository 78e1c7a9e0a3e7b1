-- The player directory after the daily profile upsert.
WITH d AS (SELECT key, fetched_at, body FROM api_responses
           WHERE kind = 'profile' AND status = 200 AND body IS NOT NULL
             AND json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (SELECT key, fetched_at, body->>'puuid' AS puuid, body->>'id' AS id,
             body->>'accountId' AS accountId, body->>'name' AS name,
             TRY_CAST(body->>'profileIconId' AS BIGINT) AS profileIconId,
             TRY_CAST(body->>'summonerLevel' AS BIGINT) AS summonerLevel,
             TRY_CAST(body->>'revisionDate' AS BIGINT) AS revisionDate
      FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC,
                                   revisionDate DESC NULLS LAST, key ASC) AS rn
      FROM p WHERE puuid IS NOT NULL),
b AS (SELECT * FROM r WHERE rn = 1),
merged AS (
    SELECT coalesce(t.puuid, b.puuid) AS puuid,
           CASE WHEN t.puuid IS NOT NULL THEN t.id ELSE b.id END AS id,
           CASE WHEN t.puuid IS NOT NULL THEN t.accountId ELSE b.accountId END AS accountId,
           CASE WHEN b.puuid IS NOT NULL THEN b.name ELSE t.name END AS name,
           CASE WHEN b.puuid IS NOT NULL THEN b.profileIconId ELSE t.profileIconId END AS profileIconId,
           CASE WHEN b.puuid IS NOT NULL THEN b.summonerLevel ELSE t.summonerLevel END AS summonerLevel,
           CASE WHEN b.puuid IS NOT NULL THEN b.revisionDate ELSE t.revisionDate END AS revisionDate,
           CASE WHEN b.puuid IS NOT NULL THEN timezone('UTC', b.fetched_at) ELSE t.regDate END AS regDate
    FROM summoners_puuid t FULL OUTER JOIN b ON t.puuid = b.puuid)
SELECT puuid, name FROM merged ORDER BY regDate DESC, puuid ASC LIMIT 300
