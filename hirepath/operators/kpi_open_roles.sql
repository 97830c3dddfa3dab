-- Openings whose status is exactly Open.
SELECT metric, value FROM (SELECT 0 AS ord, 'open_roles' AS metric, (SELECT CAST(count(*) FILTER (WHERE status = 'Open') AS DOUBLE) FROM job_roles) AS value)
