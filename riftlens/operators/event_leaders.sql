-- Highest total per event measure, for players and for champions.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300), cohort AS (SELECT DISTINCT ON (matchId, puuid) * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster)),
bp AS (SELECT puuid, count(*) AS "count",
       sum(inhibitorKills)::BIGINT AS inhibitorKills, sum(turretKills)::BIGINT AS turretKills,
       sum(damagePerMinute) AS damagePerMinute, sum(visionScorePerMinute) AS visionScorePerMinute,
       count(*) FILTER (WHERE firstBloodKill) AS firstBloodKill, count(*) FILTER (WHERE firstTowerKill) AS firstTowerKill,
       sum(pentaKills)::BIGINT AS pentaKills, sum(soloKills)::BIGINT AS soloKills,
       sum(quickSoloKills)::BIGINT AS quickSoloKills, sum(soloBaronKills)::BIGINT AS soloBaronKills
FROM cohort GROUP BY puuid),
bc AS (SELECT championId, count(*) AS "count",
       sum(inhibitorKills)::BIGINT AS inhibitorKills, sum(turretKills)::BIGINT AS turretKills,
       sum(damagePerMinute) AS damagePerMinute, sum(visionScorePerMinute) AS visionScorePerMinute,
       count(*) FILTER (WHERE firstBloodKill) AS firstBloodKill, count(*) FILTER (WHERE firstTowerKill) AS firstTowerKill,
       sum(pentaKills)::BIGINT AS pentaKills, sum(soloKills)::BIGINT AS soloKills,
       sum(quickSoloKills)::BIGINT AS quickSoloKills, sum(soloBaronKills)::BIGINT AS soloBaronKills
FROM cohort GROUP BY championId),
lp AS (SELECT 'inhibitorKills' AS measure, 'player' AS scope, puuid AS k, "count" AS games, inhibitorKills::DOUBLE AS total FROM bp WHERE inhibitorKills IS NOT NULL
    UNION ALL SELECT 'turretKills' AS measure, 'player' AS scope, puuid AS k, "count" AS games, turretKills::DOUBLE AS total FROM bp WHERE turretKills IS NOT NULL
    UNION ALL SELECT 'damagePerMinute' AS measure, 'player' AS scope, puuid AS k, "count" AS games, damagePerMinute::DOUBLE AS total FROM bp WHERE damagePerMinute IS NOT NULL
    UNION ALL SELECT 'visionScorePerMinute' AS measure, 'player' AS scope, puuid AS k, "count" AS games, visionScorePerMinute::DOUBLE AS total FROM bp WHERE visionScorePerMinute IS NOT NULL
    UNION ALL SELECT 'firstBloodKill' AS measure, 'player' AS scope, puuid AS k, "count" AS games, firstBloodKill::DOUBLE AS total FROM bp WHERE firstBloodKill IS NOT NULL
    UNION ALL SELECT 'firstTowerKill' AS measure, 'player' AS scope, puuid AS k, "count" AS games, firstTowerKill::DOUBLE AS total FROM bp WHERE firstTowerKill IS NOT NULL
    UNION ALL SELECT 'pentaKills' AS measure, 'player' AS scope, puuid AS k, "count" AS games, pentaKills::DOUBLE AS total FROM bp WHERE pentaKills IS NOT NULL
    UNION ALL SELECT 'soloKills' AS measure, 'player' AS scope, puuid AS k, "count" AS games, soloKills::DOUBLE AS total FROM bp WHERE soloKills IS NOT NULL
    UNION ALL SELECT 'quickSoloKills' AS measure, 'player' AS scope, puuid AS k, "count" AS games, quickSoloKills::DOUBLE AS total FROM bp WHERE quickSoloKills IS NOT NULL
    UNION ALL SELECT 'soloBaronKills' AS measure, 'player' AS scope, puuid AS k, "count" AS games, soloBaronKills::DOUBLE AS total FROM bp WHERE soloBaronKills IS NOT NULL),
lc AS (SELECT 'inhibitorKills' AS measure, 'champion' AS scope, championId AS k, "count" AS games, inhibitorKills::DOUBLE AS total FROM bc WHERE inhibitorKills IS NOT NULL
    UNION ALL SELECT 'turretKills' AS measure, 'champion' AS scope, championId AS k, "count" AS games, turretKills::DOUBLE AS total FROM bc WHERE turretKills IS NOT NULL
    UNION ALL SELECT 'damagePerMinute' AS measure, 'champion' AS scope, championId AS k, "count" AS games, damagePerMinute::DOUBLE AS total FROM bc WHERE damagePerMinute IS NOT NULL
    UNION ALL SELECT 'visionScorePerMinute' AS measure, 'champion' AS scope, championId AS k, "count" AS games, visionScorePerMinute::DOUBLE AS total FROM bc WHERE visionScorePerMinute IS NOT NULL
    UNION ALL SELECT 'firstBloodKill' AS measure, 'champion' AS scope, championId AS k, "count" AS games, firstBloodKill::DOUBLE AS total FROM bc WHERE firstBloodKill IS NOT NULL
    UNION ALL SELECT 'firstTowerKill' AS measure, 'champion' AS scope, championId AS k, "count" AS games, firstTowerKill::DOUBLE AS total FROM bc WHERE firstTowerKill IS NOT NULL
    UNION ALL SELECT 'pentaKills' AS measure, 'champion' AS scope, championId AS k, "count" AS games, pentaKills::DOUBLE AS total FROM bc WHERE pentaKills IS NOT NULL
    UNION ALL SELECT 'soloKills' AS measure, 'champion' AS scope, championId AS k, "count" AS games, soloKills::DOUBLE AS total FROM bc WHERE soloKills IS NOT NULL
    UNION ALL SELECT 'quickSoloKills' AS measure, 'champion' AS scope, championId AS k, "count" AS games, quickSoloKills::DOUBLE AS total FROM bc WHERE quickSoloKills IS NOT NULL
    UNION ALL SELECT 'soloBaronKills' AS measure, 'champion' AS scope, championId AS k, "count" AS games, soloBaronKills::DOUBLE AS total FROM bc WHERE soloBaronKills IS NOT NULL),
rp AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY total DESC, k ASC) AS rn FROM lp),
rc AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY total DESC, k ASC) AS rn FROM lc)
SELECT measure, scope, k AS leader, total, games FROM rp WHERE rn = 1
UNION ALL
SELECT measure, scope, CAST(k AS VARCHAR) AS leader, total, games FROM rc WHERE rn = 1
