-- Each interviewer's scores against other interviewers' for the same candidates and competencies.
WITH s AS (
  SELECT DISTINCT scorecard_id, candidate_id, competency, interviewer_name, score FROM scorecards
  WHERE score BETWEEN 1 AND 5 AND interviewer_name IS NOT NULL AND competency IS NOT NULL
),
p AS (
  SELECT a.scorecard_id, a.candidate_id, a.interviewer_name, a.score, avg(b.score) AS peer_score
  FROM s a JOIN s b ON b.candidate_id = a.candidate_id AND b.competency = a.competency AND b.interviewer_name <> a.interviewer_name
  GROUP BY ALL
)
SELECT interviewer_name, count(*) AS n_scores, count(DISTINCT candidate_id) AS n_candidates, avg(score) AS mean_score, avg(peer_score) AS mean_peer_score
FROM p GROUP BY interviewer_name
