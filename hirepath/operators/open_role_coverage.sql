-- Openings, open headcount and candidates' latest step per role name.
WITH l AS (
  SELECT candidate_id, stage_name AS latest_stage FROM (
    SELECT candidate_id, stage_name, row_number() OVER (
      PARTITION BY candidate_id
      ORDER BY (CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END) IS NULL DESC, CASE WHEN regexp_full_match(entered_stage_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(entered_stage_at, '%Y-%m-%dT%H:%M:%S') END DESC, event_id DESC) AS rn
    FROM stage_events
  ) WHERE rn = 1
),
p AS (
  SELECT trim(coalesce(c.target_role, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS role_name, l.latest_stage
  FROM candidates c LEFT JOIN l ON l.candidate_id = c.candidate_id
),
g AS (
  SELECT role_name, count(*) AS n_candidates,
    count(*) FILTER (WHERE latest_stage IN ('Sourced')) AS at_sourced, count(*) FILTER (WHERE latest_stage IN ('Contacted')) AS at_contacted, count(*) FILTER (WHERE latest_stage IN ('Recruiter Screen')) AS at_screen, count(*) FILTER (WHERE latest_stage IN ('Hiring Manager','Panel')) AS at_interview, count(*) FILTER (WHERE latest_stage IN ('Offer')) AS at_offer, count(*) FILTER (WHERE latest_stage IN ('Hired')) AS at_hired, count(*) FILTER (WHERE latest_stage IN ('Rejected')) AS at_rejected, count(*) FILTER (WHERE latest_stage IN ('Withdrawn')) AS at_withdrawn,
    count(*) FILTER (WHERE latest_stage NOT IN ('Sourced','Contacted','Recruiter Screen','Hiring Manager','Panel','Offer','Hired','Rejected','Withdrawn')) AS at_other,
    count(*) FILTER (WHERE latest_stage IS NULL) AS no_stays
  FROM p GROUP BY role_name
),
o AS (
  SELECT trim(coalesce(role_name, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS role_name, count(*) AS openings,
         count(*) FILTER (WHERE status = 'Open') AS open_openings,
         coalesce(sum(CASE WHEN status = 'Open' THEN coalesce(headcount, 0) END), 0) AS open_headcount
  FROM job_roles GROUP BY 1
)
SELECT o.role_name, CAST(o.openings AS BIGINT) AS openings, CAST(o.open_openings AS BIGINT) AS open_openings,
       CAST(o.open_headcount AS BIGINT) AS open_headcount,
       CAST(coalesce(g.n_candidates, 0) AS BIGINT) AS n_candidates,
       CAST(coalesce(g.at_sourced, 0) AS BIGINT) AS at_sourced, CAST(coalesce(g.at_contacted, 0) AS BIGINT) AS at_contacted, CAST(coalesce(g.at_screen, 0) AS BIGINT) AS at_screen, CAST(coalesce(g.at_interview, 0) AS BIGINT) AS at_interview, CAST(coalesce(g.at_offer, 0) AS BIGINT) AS at_offer, CAST(coalesce(g.at_hired, 0) AS BIGINT) AS at_hired, CAST(coalesce(g.at_rejected, 0) AS BIGINT) AS at_rejected, CAST(coalesce(g.at_withdrawn, 0) AS BIGINT) AS at_withdrawn, CAST(coalesce(g.at_other, 0) AS BIGINT) AS at_other,
       CAST(coalesce(g.no_stays, 0) AS BIGINT) AS no_stays
FROM o LEFT JOIN g ON g.role_name = o.role_name ORDER BY o.role_name
