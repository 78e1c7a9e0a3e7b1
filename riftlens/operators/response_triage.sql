-- Outcome, attempts, last status and fetch times per (kind, key).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY kind, key
                                        ORDER BY fetched_at DESC, status DESC) AS rn
           FROM api_responses)
SELECT kind, key,
       CASE WHEN bool_or(status = 200) THEN 'accepted'
            WHEN bool_or(status = 429) THEN 'retry' ELSE 'failed' END AS outcome,
       count(*) AS attempts, CAST(max(CASE WHEN rn = 1 THEN status END) AS INTEGER) AS last_status,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM r GROUP BY kind, key
