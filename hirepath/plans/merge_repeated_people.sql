-- Distinct clean events of known candidates, under the lowest id of each repeated person.
WITH w AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS space),
m AS (
  SELECT candidate_id, min(candidate_id) OVER (PARTITION BY trim(full_name, space), trim(coalesce(current_company, ''), space), trim(coalesce(target_role, ''), space)) AS merged_id
  FROM candidates, w
)
SELECT DISTINCT event_id, m.merged_id AS candidate_id, trim(stage_name, space) AS stage_name, entered_stage_at, exited_stage_at,
       trim(coalesce(outcome, ''), space) AS outcome, trim(coalesce(owner, ''), space) AS owner, recorded_at
FROM stage_events e JOIN m ON m.candidate_id = e.candidate_id, w
WHERE trim(stage_name, space) IN ('Hired','Rejected','Withdrawn','Sourced','Contacted','Recruiter Screen','Hiring Manager','Panel','Offer')
