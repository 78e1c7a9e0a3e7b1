-- Responses, throttled and failed per 10-minute UTC window and kind.
WITH w AS (SELECT to_timestamp(floor(epoch_us(fetched_at) / 600000000) * 600) AS window_start,
                  kind, status FROM api_responses)
SELECT window_start, kind, count(*) AS responses,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status <> 200 AND status <> 429) AS failed,
       count(*) FILTER (WHERE status = 429) / count(*) AS throttle_share
FROM w GROUP BY window_start, kind
