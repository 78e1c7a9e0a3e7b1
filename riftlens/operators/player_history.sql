-- All stored rows of the newest-profiled roster player.
WITH p AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 1)
SELECT DISTINCT * FROM match_by_summoners WHERE puuid = (SELECT puuid FROM p)
