WITH entries AS (
  SELECT DISTINCT ON (batch_id, line_no) learner_id, batch_id, line_no, date, category, actual, target, uploaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log)
  WHERE date IS NOT NULL AND category IS NOT NULL
),
x AS (
  SELECT *, strftime(date, '%y年%W週') AS week,
         uploaded_at >= CAST(date + CAST(8 - isodow(date) AS INTEGER) AS TIMESTAMP) AS late
  FROM entries
)
SELECT week, count(*) AS entries, count(*) FILTER (WHERE late) AS late_entries,
  coalesce(sum(coalesce(actual, 0)) FILTER (WHERE late), 0)::DOUBLE AS late_actual,
  CAST(max(date_diff('day', date, CAST(uploaded_at AS DATE))) FILTER (WHERE late) AS INTEGER) AS max_delay_days
FROM x GROUP BY week
