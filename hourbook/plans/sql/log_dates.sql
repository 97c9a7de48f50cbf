SELECT date_text, date, strftime(date, '%y年%W週') AS week
FROM (SELECT DISTINCT date_text, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log WHERE date_text IS NOT NULL)
