-- Landed and distinct responses of each kind and UTC day.
WITH r AS (
    SELECT kind, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, key, status, body, fetched_at
    FROM api_responses GROUP BY kind, key, status, body, fetched_at
)
SELECT kind, day, CAST(sum(n) AS BIGINT) AS rows_landed, count(*) AS responses, count(DISTINCT key) AS keys,
       CAST(sum(coalesce(strlen(body), 0)) AS BIGINT) AS body_bytes
FROM r GROUP BY kind, day
