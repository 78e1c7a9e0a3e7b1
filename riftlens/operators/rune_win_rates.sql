-- Games and wins by champion, keystone and secondary rune style.
WITH p AS (SELECT DISTINCT matchId, puuid, championId, win, perks FROM match_by_summoners),
s AS (SELECT championId, win,
             CAST(json_extract(replace(perks, '''', '"'), '$.styles') AS JSON[]) AS styles FROM p),
r AS (SELECT championId, win,
             CAST(json_extract([x FOR x IN styles IF json_extract_string(x, '$.description') = 'primaryStyle'][1],
                               '$.selections[0].perk') AS BIGINT) AS keystone,
             CAST(json_extract([x FOR x IN styles IF json_extract_string(x, '$.description') = 'subStyle'][1],
                               '$.style') AS BIGINT) AS sub_style FROM s)
SELECT championId, keystone, sub_style, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
       count(*) FILTER (WHERE win) / count(*) AS win_rate
FROM r GROUP BY 1, 2, 3
