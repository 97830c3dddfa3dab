-- Data-quality check hired_without_offer.
SELECT 'hired_without_offer' AS check_name, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT candidate_id FROM stage_events WHERE stage_name = 'Hired') h
WHERE NOT EXISTS (SELECT 1 FROM stage_events o WHERE o.candidate_id = h.candidate_id AND o.stage_name = 'Offer')
