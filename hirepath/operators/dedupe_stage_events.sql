-- Each delivered event once.
SELECT DISTINCT * FROM stage_events
