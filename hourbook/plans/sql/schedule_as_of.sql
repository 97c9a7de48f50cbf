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
resolved AS (SELECT learner_id, apply_start_dt, weekday_time, holiday_time, recorded_at, versions FROM ranked WHERE rn = 1),
starts AS (
  SELECT learner_id, coalesce(max(apply_start_dt) FILTER (WHERE apply_start_dt <= DATE '2024-04-01'), min(apply_start_dt)) AS start
  FROM resolved GROUP BY learner_id
),
kept AS (
  SELECT r.learner_id, r.apply_start_dt,
    last_value(r.weekday_time IGNORE NULLS) OVER w AS weekday_time,
    last_value(r.holiday_time IGNORE NULLS) OVER w AS holiday_time
  FROM resolved r JOIN starts s ON s.learner_id = r.learner_id AND r.apply_start_dt >= s.start
  WINDOW w AS (PARTITION BY r.learner_id ORDER BY r.apply_start_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
days AS (
  SELECT s.learner_id, CAST(unnest(generate_series(DATE '2024-04-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM starts s
),
as_of AS (
  SELECT d.learner_id, d.date, k.apply_start_dt AS segment_start, k.weekday_time, k.holiday_time
  FROM days d ASOF LEFT JOIN kept k ON k.learner_id = d.learner_id AND d.date >= k.apply_start_dt
)
SELECT learner_id, date, weekday_time, holiday_time FROM as_of
