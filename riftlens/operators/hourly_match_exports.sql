-- Rows written per export of the hourly export job.
WITH roster AS (SELECT puuid FROM summoners_puuid ORDER BY regDate DESC, puuid ASC LIMIT 300), cohort AS (SELECT DISTINCT * FROM match_by_summoners WHERE puuid IN (SELECT puuid FROM roster))
SELECT 'all_match_data' AS export, count(*) AS "rows" FROM cohort
UNION ALL SELECT 'top_player_table', count(*) FROM cohort
UNION ALL SELECT 'sp_table_by_puuid', count(DISTINCT puuid) FROM cohort
UNION ALL SELECT 'sp_table_by_championId', count(DISTINCT championId) FROM cohort
UNION ALL SELECT 'summoners_match', count(*) FROM cohort
