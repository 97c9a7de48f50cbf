WITH entries AS (
  SELECT DISTINCT ON (batch_id, line_no) learner_id, batch_id, line_no, date, category, actual, target, uploaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log)
  WHERE date IS NOT NULL AND category IS NOT NULL
),
sums AS (
  SELECT learner_id, strftime(date, '%y年%W週') AS week, category, coalesce(sum(actual), 0)::DOUBLE AS actual_total
  FROM entries GROUP BY ALL
),
weeks AS (SELECT *, sum(actual_total) OVER (PARTITION BY learner_id, week) AS week_actual_total FROM sums)
SELECT learner_id, week, category, actual_total, week_actual_total,
  round(actual_total / nullif(week_actual_total, 0) * 100, 1) AS share
FROM weeks
