WITH entries AS (
  SELECT DISTINCT ON (batch_id, line_no) learner_id, date, actual
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log)
  WHERE date IS NOT NULL AND category IS NOT NULL
),
days AS (
  SELECT learner_id, date FROM entries GROUP BY ALL HAVING coalesce(sum(actual), 0) > 0
),
islands AS (
  SELECT learner_id, date, date - CAST(row_number() OVER (PARTITION BY learner_id ORDER BY date) AS INTEGER) AS island
  FROM days
),
runs AS (
  SELECT learner_id, min(date) AS start, max(date) AS "end", count(*) AS days FROM islands GROUP BY learner_id, island
),
ranked AS (
  SELECT *, sum(days) OVER (PARTITION BY learner_id) AS study_days,
         row_number() OVER (PARTITION BY learner_id ORDER BY days DESC, start) AS rn
  FROM runs
)
SELECT learner_id, study_days, days AS longest_streak, start AS streak_start, "end" AS streak_end
FROM ranked WHERE rn = 1
