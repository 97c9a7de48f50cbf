WITH valid AS (
  SELECT learner_id, CASE WHEN regexp_full_match(apply_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(apply_start_dt, 1, 4) <> '0000' THEN CAST(try_strptime(apply_start_dt, '%Y-%m-%d') AS DATE) END AS apply_start_dt, weekday_time, holiday_time, recorded_at
  FROM schedule_changes WHERE (CASE WHEN regexp_full_match(apply_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(apply_start_dt, 1, 4) <> '0000' THEN CAST(try_strptime(apply_start_dt, '%Y-%m-%d') AS DATE) END) IS NOT NULL
),
logged AS (SELECT learner_id, count(*) AS log_rows FROM (SELECT DISTINCT ON (batch_id, line_no) learner_id FROM study_log) GROUP BY learner_id),
sched AS (
  SELECT learner_id, min(apply_start_dt) AS first_change,
         max(apply_start_dt) FILTER (WHERE apply_start_dt <= DATE '2024-04-01') AS anchor
  FROM valid GROUP BY learner_id
)
SELECT g.learner_id,
  CASE WHEN s.first_change IS NULL THEN 'none' ELSE 'late_start' END AS problem,
  s.first_change, g.log_rows
FROM logged g LEFT JOIN sched s ON s.learner_id = g.learner_id
WHERE s.first_change IS NULL OR s.anchor IS NULL
