WITH valid AS (
  SELECT learner_id, CASE WHEN regexp_full_match(apply_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(apply_start_dt, 1, 4) <> '0000' THEN CAST(try_strptime(apply_start_dt, '%Y-%m-%d') AS DATE) END AS apply_start_dt, weekday_time, holiday_time, recorded_at
  FROM schedule_changes WHERE (CASE WHEN regexp_full_match(apply_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(apply_start_dt, 1, 4) <> '0000' THEN CAST(try_strptime(apply_start_dt, '%Y-%m-%d') AS DATE) END) IS NOT NULL
)
SELECT learner_id, max(apply_start_dt) FILTER (WHERE apply_start_dt <= DATE '2024-04-01') AS anchor_date,
  min(apply_start_dt) AS first_date
FROM valid GROUP BY learner_id
