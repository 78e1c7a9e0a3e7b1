-- The ladder history after appending accepted ladder entries not yet stored.
WITH d AS (SELECT DISTINCT body, fetched_at FROM api_responses
           WHERE kind = 'ladder' AND status = 200 AND body IS NOT NULL),
p AS (SELECT fetched_at,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN from_json(body,
                 '{"entries": [{"summonerId": "VARCHAR", "summonerName": "VARCHAR",
                   "leaguePoints": "BIGINT", "rank": "VARCHAR", "wins": "BIGINT", "losses": "BIGINT",
                   "veteran": "BOOLEAN", "inactive": "BOOLEAN", "freshBlood": "BOOLEAN",
                   "hotStreak": "BOOLEAN"}]}') END AS j
      FROM d),
e AS (SELECT fetched_at, unnest(j.entries) AS e FROM p WHERE j IS NOT NULL),
b AS (SELECT DISTINCT ON (e.summonerId, timezone('UTC', fetched_at))
             e.summonerId, e.summonerName, e.leaguePoints, e.rank, e.wins, e.losses, e.veteran,
             e.inactive, e.freshBlood, e.hotStreak, timezone('UTC', fetched_at) AS regDate
      FROM e)
SELECT DISTINCT * FROM summoners
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (
    SELECT 1 FROM summoners s WHERE s.summonerId = b.summonerId AND s.regDate = b.regDate)
