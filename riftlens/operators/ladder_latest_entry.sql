-- Each ladder player's newest entry with its fetch count and first fetch.
WITH d AS (SELECT DISTINCT * FROM summoners),
agg AS (SELECT summonerId, max(regDate) AS last_reg, count(DISTINCT regDate) AS entries,
               min(regDate) AS first_seen FROM d GROUP BY summonerId)
SELECT d.*, a.entries, a.first_seen
FROM d JOIN agg a ON d.summonerId = a.summonerId AND d.regDate = a.last_reg
