-- Delay between a game's end and the landing of its document, per fetch hour.
WITH d AS (SELECT DISTINCT kind, key, status, body, fetched_at FROM api_responses
           WHERE kind = 'match' AND status = 200 AND body IS NOT NULL),
p AS (SELECT fetched_at,
             CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.info.gameCreation') AS BIGINT) END AS c,
             CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.info.gameDuration') AS BIGINT) END AS du,
             CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.info.gameEndTimestamp') AS BIGINT) END AS en
      FROM d),
x AS (SELECT date_trunc('hour', fetched_at) AS fetch_hour,
             epoch_us(fetched_at) / 1e6 - coalesce(en, c + 1000 * du) / 1000.0 AS delay
      FROM p WHERE c IS NOT NULL AND du IS NOT NULL)
SELECT fetch_hour, count(*) AS documents, min(delay) AS min_delay_s, avg(delay) AS avg_delay_s,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE delay > 86400) AS late
FROM x GROUP BY fetch_hour
