-- Players whose NFC-normalized, trimmed display name changed.
WITH e AS (SELECT DISTINCT summonerId, regDate, trim(nfc_normalize(summonerName)) AS name
           FROM summoners WHERE summonerName IS NOT NULL),
f AS (SELECT *, lag(name) OVER (PARTITION BY summonerId ORDER BY regDate) AS prev FROM e)
SELECT summonerId, count(DISTINCT name) AS names,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> name) AS changes,
       arg_min(name, regDate) AS first_name, arg_max(name, regDate) AS last_name
FROM f GROUP BY summonerId HAVING count(DISTINCT name) >= 2
