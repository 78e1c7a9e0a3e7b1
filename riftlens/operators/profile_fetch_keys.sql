-- Summoner ids of the newest 300 ladder rows, repeats kept.
SELECT summonerId, regDate FROM summoners ORDER BY regDate DESC, summonerId ASC LIMIT 300
