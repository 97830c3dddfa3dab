-- Candidate rows per target role as stored.
SELECT target_role, CAST(count(*) AS BIGINT) AS n_candidates FROM candidates GROUP BY target_role ORDER BY n_candidates DESC, target_role
