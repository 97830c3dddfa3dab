-- Distinct events per label as stored.
SELECT stage_name, CAST(count(*) AS BIGINT) AS n_events FROM (SELECT DISTINCT * FROM stage_events)
GROUP BY stage_name ORDER BY n_events DESC, stage_name
