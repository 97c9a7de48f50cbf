WITH y AS (
  SELECT DISTINCT year(d) AS y FROM (SELECT CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS d FROM study_log) WHERE d IS NOT NULL
),
days AS (
  SELECT y, CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS date FROM y
)
SELECT date, CAST(y AS INTEGER) AS week_year, CAST(strftime(date, '%W') AS INTEGER) AS week_no,
  strftime(date, '%y年%W週') AS week
FROM days
