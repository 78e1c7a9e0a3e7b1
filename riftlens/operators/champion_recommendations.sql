-- Five unplayed champions per player, by similarity to the champions the player has.
WITH pools AS (
    SELECT puuid, championId, ln(1 + count(DISTINCT matchId)) AS weight FROM match_by_summoners GROUP BY ALL
), lengths AS (
    SELECT championId, sqrt(sum(weight * weight)) AS length FROM pools GROUP BY championId
), alike AS (
    SELECT a.championId, b.championId AS other, sum(a.weight * b.weight) / any_value(x.length) / any_value(y.length) AS similarity
    FROM pools a JOIN pools b ON a.puuid = b.puuid AND a.championId <> b.championId
    JOIN lengths x ON x.championId = a.championId JOIN lengths y ON y.championId = b.championId
    GROUP BY a.championId, b.championId
), scored AS (
    SELECT p.puuid, s.other AS championId,
           round(sum(p.weight * s.similarity) / (SELECT sum(weight) FROM pools o WHERE o.puuid = p.puuid), 9) AS score,
           first(p.championId ORDER BY round(p.weight * s.similarity, 9) DESC, p.championId) AS because_of
    FROM pools p JOIN alike s USING (championId)
    WHERE NOT EXISTS (SELECT 1 FROM pools o WHERE o.puuid = p.puuid AND o.championId = s.other)
    GROUP BY p.puuid, s.other
)
SELECT puuid, row_number() OVER (PARTITION BY puuid ORDER BY score DESC, championId)::INT AS rank, championId, score, because_of
FROM scored QUALIFY rank <= 5
