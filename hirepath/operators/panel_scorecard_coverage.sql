-- Scorecards, interviewers, competencies and scores per Panel candidate.
WITH p AS (SELECT DISTINCT candidate_id FROM stage_events WHERE stage_name = 'Panel'),
s AS (SELECT DISTINCT * FROM scorecards),
g AS (
  SELECT candidate_id, count(*) AS n_scorecards, count(DISTINCT interviewer_name) AS n_interviewers,
         count(DISTINCT competency) AS n_competencies, count(*) FILTER (WHERE score BETWEEN 1 AND 5) AS n_scores
  FROM s GROUP BY candidate_id
)
SELECT p.candidate_id, CAST(coalesce(g.n_scorecards, 0) AS BIGINT) AS n_scorecards,
       CAST(coalesce(g.n_interviewers, 0) AS BIGINT) AS n_interviewers,
       CAST(coalesce(g.n_competencies, 0) AS BIGINT) AS n_competencies,
       CAST(coalesce(g.n_scores, 0) AS BIGINT) AS n_scores
FROM p LEFT JOIN g ON g.candidate_id = p.candidate_id
