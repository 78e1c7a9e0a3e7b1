-- Invalid accepted match responses with the first failed check.
WITH d AS (SELECT DISTINCT kind, key, status, body, fetched_at FROM api_responses
           WHERE kind = 'match' AND status = 200),
j AS (SELECT key, fetched_at,
             coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AS ok, body
      FROM d),
f AS (SELECT key, fetched_at, ok,
             CASE WHEN ok THEN json_type(body, '$.metadata') END AS meta_type,
             CASE WHEN ok THEN json_type(body, '$.info') END AS info_type,
             CASE WHEN ok THEN json_extract_string(body, '$.metadata.matchId') END AS mid,
             body FROM j),
h AS (SELECT *,
             list_bool_or([NOT ((info_type = 'OBJECT' AND json_exists(body, '$.info.' || x))
                                OR (meta_type = 'OBJECT' AND json_exists(body, '$.metadata.' || x)))
                           FOR x IN ['gameCreation', 'gameDuration', 'gameEndTimestamp', 'gameId',
                                     'gameMode', 'gameName', 'gameStartTimestamp', 'gameType',
                                     'gameVersion', 'mapId', 'platformId', 'queueId']]) AS missing,
             CASE WHEN info_type = 'OBJECT' AND json_exists(body, '$.info.queueId')
                  THEN TRY_CAST(json_extract_string(body, '$.info.queueId') AS BIGINT)
                  ELSE TRY_CAST(json_extract_string(body, '$.metadata.queueId') AS BIGINT) END AS q
      FROM f WHERE ok),
r AS (SELECT key, fetched_at,
             CASE WHEN meta_type IS DISTINCT FROM 'OBJECT' OR mid IS NULL OR mid <> key THEN 'key_mismatch'
                  WHEN missing THEN 'missing_header_field'
                  WHEN q = 420 AND (json_type(body, '$.info.participants') IS DISTINCT FROM 'ARRAY'
                                    OR json_array_length(body, '$.info.participants') <> 10)
                       THEN 'participant_count'
                  WHEN q = 420 AND list_bool_or([coalesce(json_type(p, '$.challenges'), 'NULL') <> 'OBJECT'
                                                 FOR p IN json_extract(body, '$.info.participants[*]')])
                       THEN 'missing_challenges'
                  WHEN q = 420 AND (json_type(body, '$.info.teams') IS DISTINCT FROM 'ARRAY'
                                    OR json_array_length(body, '$.info.teams') <> 2
                                    OR list_bool_or([coalesce(json_array_length(t, '$.bans'), -1) <> 5
                                                     FOR t IN json_extract(body, '$.info.teams[*]')]))
                       THEN 'team_bans' END AS reason
      FROM h)
SELECT key, fetched_at, 'unparsable' AS reason FROM j WHERE NOT ok
UNION ALL
SELECT key, fetched_at, reason FROM r WHERE reason IS NOT NULL
