-- Data-quality check duplicate_candidates.
SELECT 'duplicate_candidates' AS check_name, CAST(count(*) AS BIGINT) AS n FROM (SELECT 1 FROM candidates GROUP BY full_name, current_company, target_role HAVING count(*) > 1)
