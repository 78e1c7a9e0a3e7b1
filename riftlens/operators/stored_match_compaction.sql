-- The header table without repeated rows.
SELECT DISTINCT * FROM match_result
