WITH rows AS (SELECT DISTINCT ON (batch_id, line_no) learner_id, category FROM study_log)
SELECT category, count(*) AS entries, count(DISTINCT learner_id) AS learners FROM rows GROUP BY category
