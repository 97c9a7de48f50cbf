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
),
good AS (
  SELECT feed_id, feed_year, fetched_at, body FROM holiday_feeds
  WHERE status_code = 200 AND body IS NOT NULL AND body <> '' AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.holidays') = 'ARRAY'
),
listed AS (
  SELECT feed_year, fetched_at, pos, CASE WHEN regexp_full_match(h.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(h.date, 1, 4) <> '0000' THEN CAST(try_strptime(h.date, '%Y-%m-%d') AS DATE) END AS date, h.name AS holiday_name
  FROM (
    SELECT feed_year, fetched_at,
           unnest(from_json(json_extract(body, '$.holidays'), '[{"date": "VARCHAR", "name": "VARCHAR"}]')) AS h,
           unnest(generate_series(1, CAST(json_array_length(body, '$.holidays') AS BIGINT))) AS pos
    FROM good WHERE feed_year IN (2024, 2025)
  )
),
hol AS (SELECT date, arg_max(holiday_name, (feed_year, fetched_at, pos)) AS holiday_name FROM listed WHERE date IS NOT NULL GROUP BY date),
dim AS (
  SELECT d.date, dayname(d.date) AS weekday_name, isodow(d.date) >= 6 AS is_weekend,
         isodow(d.date) >= 6 OR h.holiday_name IS NOT NULL AS is_holiday,
         CASE WHEN isodow(d.date) >= 6 THEN '週末' ELSE h.holiday_name END AS holiday_name
  FROM (SELECT CAST(unnest(generate_series(DATE '2024-04-01', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS date) d
  LEFT JOIN hol h ON h.date = d.date
),
cal AS (
  SELECT a.learner_id, a.date, a.segment_start, m.weekday_name, m.is_weekend, m.is_holiday, m.holiday_name,
         CASE WHEN m.is_holiday THEN a.holiday_time ELSE a.weekday_time END AS hours
  FROM as_of a JOIN dim m ON m.date = a.date
)
SELECT learner_id, count(*) AS days, count(*) FILTER (WHERE is_weekend) AS weekend_days,
  count(*) FILTER (WHERE is_holiday) AS holiday_days, count(*) FILTER (WHERE hours IS NULL) AS null_hour_days,
  coalesce(sum(hours), 0)::DOUBLE AS hours
FROM cal GROUP BY learner_id
