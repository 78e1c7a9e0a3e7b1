-- puuid to name of the 300 newest-written profiles.
SELECT puuid, name FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300
