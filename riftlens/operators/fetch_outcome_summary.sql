-- Responses landed per kind, UTC hour and status.
SELECT kind, date_trunc('hour', fetched_at) AS fetch_hour, status, count(*) AS responses,
       count(DISTINCT key) AS distinct_keys
FROM api_responses GROUP BY 1, 2, 3
