-- Matches per UTC day, platform and queue with mean duration and remakes.
WITH h AS (SELECT DISTINCT matchId, gameCreation, platformId, queueId, gameDuration FROM match_result)
SELECT CAST(epoch_ms(gameCreation) AS DATE) AS day, platformId, queueId, count(*) AS matches,
       avg(gameDuration::DOUBLE) AS avg_duration, count(*) FILTER (WHERE gameDuration < 300) AS remakes
FROM h GROUP BY 1, 2, 3
