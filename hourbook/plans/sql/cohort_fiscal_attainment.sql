WITH entries AS (
  SELECT DISTINCT ON (batch_id, line_no) learner_id, batch_id, line_no, date, category, actual, target, uploaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log)
  WHERE date IS NOT NULL AND category IS NOT NULL
),
sums AS (
  SELECT l.cohort, e.category, count(DISTINCT e.learner_id) AS learners,
         coalesce(sum(e.actual), 0)::DOUBLE AS actual_total, coalesce(sum(e.target), 0)::DOUBLE AS target_total
  FROM entries e LEFT JOIN learners l ON l.learner_id = e.learner_id
  WHERE e.date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
  GROUP BY l.cohort, e.category
)
SELECT cohort, category, learners, actual_total, target_total,
  round(actual_total / nullif(target_total, 0) * 100, 1) AS achievement_rate,
  actual_total - target_total AS over_target
FROM sums
