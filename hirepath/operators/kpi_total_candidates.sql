-- Candidate rows.
SELECT metric, value FROM (SELECT 0 AS ord, 'total_candidates' AS metric, (SELECT CAST(count(*) AS DOUBLE) FROM candidates) AS value)
