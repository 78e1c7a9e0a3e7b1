-- Champion results by patch, platform and position, with each combination of the three totalled.
WITH h AS (
    SELECT DISTINCT matchId, platformId, array_to_string(string_split(gameVersion, '.')[1:2], '.') AS patch FROM match_result
), r AS (
    SELECT DISTINCT ON (matchId, puuid) matchId, championId, teamPosition, win FROM match_by_summoners
)
SELECT championId, grouping(patch) = 0 AS by_patch, grouping(platformId) = 0 AS by_platform,
       grouping(teamPosition) = 0 AS by_position, patch, platformId, teamPosition, count(*) AS games,
       count(*) FILTER (WHERE win) AS wins, count(*) FILTER (WHERE win) / count(*) AS win_rate
FROM r JOIN h USING (matchId)
GROUP BY championId, CUBE (patch, platformId, teamPosition)
