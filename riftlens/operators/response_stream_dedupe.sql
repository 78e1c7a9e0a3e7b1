-- Per match key: first fetch, copies and distinct bodies of accepted responses.
SELECT key, min(fetched_at) AS first_fetched_at, count(*) AS copies,
       count(DISTINCT body) AS distinct_bodies
FROM api_responses WHERE kind = 'match' AND status = 200 GROUP BY key
