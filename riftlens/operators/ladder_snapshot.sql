-- Newest 300 ladder rows, one per player, with the hour as text.
WITH top AS (SELECT * FROM summoners ORDER BY regDate DESC, summonerId ASC LIMIT 300),
r AS (SELECT *, row_number() OVER (PARTITION BY summonerId ORDER BY regDate DESC) AS rn FROM top)
SELECT summonerId, summonerName, leaguePoints,
       strftime(date_trunc('hour', regDate), '%Y-%m-%d %H:%M:%S') AS regDate
FROM r WHERE rn = 1
