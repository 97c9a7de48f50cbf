SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, learner_id, date, category, actual, target, logged_at, uploaded_at
FROM (SELECT *, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log)
WHERE date IS NOT NULL AND category IS NOT NULL
