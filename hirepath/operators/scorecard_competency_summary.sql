-- Cards, in-range scores and their mean per interview stage and competency.
WITH s AS (SELECT DISTINCT scorecard_id, interview_stage, competency, score FROM scorecards),
g AS (
  SELECT trim(coalesce(interview_stage, ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS interview_stage, competency, count(*) AS n_scorecards,
         count(*) FILTER (WHERE score BETWEEN 1 AND 5) AS n_scores,
         sum(score) FILTER (WHERE score BETWEEN 1 AND 5) AS score_total,
         count(*) FILTER (WHERE score IS NOT NULL AND score NOT BETWEEN 1 AND 5) AS n_out_of_range,
         count(*) FILTER (WHERE score IS NULL) AS n_missing_score
  FROM s GROUP BY 1, 2
)
SELECT interview_stage, competency, CAST(n_scorecards AS BIGINT) AS n_scorecards, CAST(n_scores AS BIGINT) AS n_scores,
       CASE WHEN n_scores > 0 THEN CAST((200 * score_total + n_scores) // (2 * n_scores) AS DOUBLE) / 100 END AS avg_score,
       CAST(n_out_of_range AS BIGINT) AS n_out_of_range, CAST(n_missing_score AS BIGINT) AS n_missing_score
FROM g
