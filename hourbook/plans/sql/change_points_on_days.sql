WITH valid AS (
  SELECT learner_id, CASE WHEN regexp_full_match(apply_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(apply_start_dt, 1, 4) <> '0000' THEN CAST(try_strptime(apply_start_dt, '%Y-%m-%d') AS DATE) END AS apply_start_dt, weekday_time, holiday_time, recorded_at
  FROM schedule_changes WHERE (CASE WHEN regexp_full_match(apply_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(apply_start_dt, 1, 4) <> '0000' THEN CAST(try_strptime(apply_start_dt, '%Y-%m-%d') AS DATE) END) IS NOT NULL
),
days AS (
  SELECT l.learner_id, CAST(unnest(generate_series(DATE '2024-04-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT learner_id FROM valid) l
)
SELECT d.learner_id, d.date, v.weekday_time, v.holiday_time, v.recorded_at
FROM days d LEFT JOIN valid v ON v.learner_id = d.learner_id AND v.apply_start_dt = d.date
