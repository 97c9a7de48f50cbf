WITH rows AS (
  SELECT DISTINCT ON (batch_id, line_no) learner_id, date_text, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date, category, actual, target
  FROM study_log
),
issues AS (
  SELECT r.learner_id,
    CASE WHEN r.date_text IS NULL THEN 'null_date'
         WHEN r.date IS NULL THEN 'bad_date'
         WHEN r.category IS NULL THEN 'null_category'
         WHEN s.category IS NULL THEN 'unknown_category'
         WHEN r.actual IS NULL OR r.target IS NULL THEN 'null_hours'
         WHEN r.actual < 0 OR r.target < 0 THEN 'negative_hours'
         WHEN r.target = 0 THEN 'zero_target'
         ELSE 'ok' END AS issue
  FROM rows r LEFT JOIN subjects s ON s.category = r.category
)
SELECT issue, count(*) AS rows, count(DISTINCT learner_id) AS learners FROM issues GROUP BY issue
