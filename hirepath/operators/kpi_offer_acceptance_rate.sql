-- Hired over offered candidates.
SELECT metric, value FROM (SELECT 0 AS ord, 'offer_acceptance_rate' AS metric, (SELECT CASE WHEN (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer') > 0 THEN CAST(CASE WHEN 2 * ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) % (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) > (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer') THEN ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) + 1 WHEN 2 * ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) % (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) < (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer') THEN ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) ELSE ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) + ((1000 * (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Hired')) // (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage_name = 'Offer')) % 2 END AS DOUBLE) / 1000 END) AS value)
