-- Players per fetch day, and those entered and left since the previous fetch day.
WITH p AS (SELECT DISTINCT CAST(regDate AS DATE) AS day, summonerId FROM summoners),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM p)),
players AS (SELECT day, count(*) AS players FROM p GROUP BY day),
entered AS (
    SELECT d.day, count(*) FILTER (WHERE q.summonerId IS NULL) AS entered
    FROM days d JOIN p ON p.day = d.day
    LEFT JOIN p q ON q.day = d.prev AND q.summonerId = p.summonerId
    GROUP BY d.day),
gone AS (
    SELECT d.day, count(*) FILTER (WHERE p.summonerId IS NULL) AS n_left
    FROM days d JOIN p q ON q.day = d.prev
    LEFT JOIN p ON p.day = d.day AND p.summonerId = q.summonerId
    GROUP BY d.day)
SELECT d.day, pl.players, e.entered, coalesce(g.n_left, 0) AS "left"
FROM days d JOIN players pl USING (day) JOIN entered e USING (day) LEFT JOIN gone g USING (day)
