-- Distinct events whose candidate does not exist.
SELECT DISTINCT e.* FROM stage_events e
WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = e.candidate_id)
