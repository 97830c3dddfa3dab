-- Distinct Hired events per target role.
SELECT c.target_role, CAST(count(*) AS BIGINT) AS hired_count
FROM (SELECT DISTINCT * FROM stage_events) e JOIN candidates c ON c.candidate_id = e.candidate_id
WHERE e.stage_name = 'Hired' GROUP BY c.target_role ORDER BY hired_count DESC, c.target_role
