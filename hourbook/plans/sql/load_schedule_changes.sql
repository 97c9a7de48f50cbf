WITH valid AS (
  SELECT learner_id, CASE WHEN regexp_full_match(apply_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(apply_start_dt, 1, 4) <> '0000' THEN CAST(try_strptime(apply_start_dt, '%Y-%m-%d') AS DATE) END AS apply_start_dt, weekday_time, holiday_time, recorded_at
  FROM schedule_changes WHERE (CASE WHEN regexp_full_match(apply_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(apply_start_dt, 1, 4) <> '0000' THEN CAST(try_strptime(apply_start_dt, '%Y-%m-%d') AS DATE) END) IS NOT NULL
),
dedup AS (SELECT DISTINCT * FROM valid),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY learner_id, apply_start_dt) AS versions,
         row_number() OVER (PARTITION BY learner_id, apply_start_dt
                            ORDER BY recorded_at DESC, weekday_time DESC NULLS LAST, holiday_time DESC NULLS LAST) AS rn
  FROM dedup
),
resolved AS (SELECT learner_id, apply_start_dt, weekday_time, holiday_time, recorded_at, versions FROM ranked WHERE rn = 1)
SELECT learner_id, apply_start_dt, weekday_time, holiday_time, recorded_at, versions FROM resolved
