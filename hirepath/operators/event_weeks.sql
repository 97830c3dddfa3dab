-- Each dated stay with its entry date and Monday-based year-week.
WITH w AS (
  SELECT candidate_id, stage_name, CAST(CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS entered_date
  FROM (SELECT DISTINCT * FROM stage_events)
  WHERE (entered_stage_at IS NOT NULL AND entered_stage_at <> '') AND stage_name <> 'InvalidStage'
),
ew AS (SELECT candidate_id, stage_name, entered_date, CAST(year(entered_date) AS VARCHAR) || '-' || lpad(CAST((dayofyear(entered_date) + 6 - (isodow(entered_date) - 1)) // 7 AS VARCHAR), 2, '0') AS year_week FROM w)
SELECT * FROM ew
