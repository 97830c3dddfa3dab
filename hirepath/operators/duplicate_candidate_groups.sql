-- Groups of candidate rows with equal raw name, company and role.
SELECT full_name, current_company, target_role, CAST(count(*) AS BIGINT) AS n_rows, min(candidate_id) AS min_candidate_id
FROM candidates GROUP BY full_name, current_company, target_role HAVING count(*) > 1
