-- Per stage label: finished stays and mean, min and max days.
WITH e AS (SELECT DISTINCT * FROM stage_events),
kept AS (
  SELECT event_id, candidate_id, stage_name, entered_stage_at, exited_stage_at, owner,
         date_diff('second', CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END, CASE WHEN regexp_full_match(exited_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(exited_stage_at, '%Y-%m-%dT%H:%M:%S') END) AS secs
  FROM e
  WHERE (entered_stage_at IS NOT NULL AND entered_stage_at <> '') AND (exited_stage_at IS NOT NULL AND exited_stage_at <> '')
    AND stage_name NOT IN ('Hired', 'Rejected', 'Withdrawn', 'InvalidStage')
),
g AS (
  SELECT stage_name, count(*) AS n, CAST(sum(secs) AS HUGEINT) AS s, count(secs) AS nt, min(secs) AS mn, max(secs) AS mx
  FROM kept GROUP BY stage_name
),
m AS (
  SELECT stage_name, CAST(n AS BIGINT) AS n_events, CASE WHEN nt > 0 THEN CAST(sign(s) * ((abs(s) * 200 + nt * 86400) // (nt * 172800)) AS DOUBLE) / 100 END AS avg_days_in_stage,
         CAST(sign(mn) * ((abs(mn) * 200 + 86400) // 172800) AS DOUBLE) / 100 AS min_days, CAST(sign(mx) * ((abs(mx) * 200 + 86400) // 172800) AS DOUBLE) / 100 AS max_days
  FROM g
)
SELECT * FROM m ORDER BY stage_name
