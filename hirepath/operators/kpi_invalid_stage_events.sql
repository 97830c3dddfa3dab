-- Distinct events labelled with the marker label.
SELECT metric, value FROM (SELECT 0 AS ord, 'invalid_stage_events' AS metric, (SELECT CAST(count(*) FILTER (WHERE stage_name = 'InvalidStage') AS DOUBLE) FROM (SELECT DISTINCT * FROM stage_events)) AS value)
