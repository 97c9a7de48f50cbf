WITH d AS (SELECT DISTINCT learner_id, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log)
SELECT learner_id, min(date) AS first_day, max(date) AS last_day,
  strftime(min(date), '%y/%m/%d(%a)') || ' ~ ' || strftime(max(date), '%y/%m/%d(%a)') AS caption,
  count(*) AS days_active
FROM d WHERE date IS NOT NULL GROUP BY learner_id
