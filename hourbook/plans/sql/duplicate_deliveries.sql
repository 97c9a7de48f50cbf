WITH per_line AS (SELECT batch_id, line_no, max(learner_id) AS learner_id, count(*) AS n FROM study_log GROUP BY ALL)
SELECT batch_id, max(learner_id) AS learner_id, count(*) AS lines, max(n) AS copies
FROM per_line GROUP BY batch_id HAVING max(n) > 1
