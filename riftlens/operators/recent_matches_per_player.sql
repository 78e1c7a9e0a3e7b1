-- Each player's five newest stored matches of any queue.
WITH h AS (SELECT DISTINCT matchId, participants, gameCreation, queueId FROM match_result),
p AS (SELECT DISTINCT puuid, matchId, gameCreation, queueId FROM (
        SELECT unnest(string_split(participants, ',')) AS puuid, matchId, gameCreation, queueId
        FROM h) WHERE puuid <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY gameCreation DESC, matchId ASC) AS rn
      FROM p)
SELECT puuid, CAST(rn AS INTEGER) AS position, matchId, gameCreation, queueId FROM r WHERE rn <= 5
