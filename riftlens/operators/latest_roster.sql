-- The roster with each player's place in newest-first order.
SELECT puuid, name, regDate,
       CAST(row_number() OVER (ORDER BY regDate DESC, puuid ASC) AS INTEGER) AS position
FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300
