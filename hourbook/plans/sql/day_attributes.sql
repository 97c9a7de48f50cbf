WITH fy AS (
  SELECT DISTINCT CAST(year(d) - CASE WHEN month(d) < 4 THEN 1 ELSE 0 END AS INTEGER) AS fy
  FROM (SELECT CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS d FROM study_log) WHERE d IS NOT NULL
),
days AS (
  SELECT fy, CAST(unnest(generate_series(make_date(fy, 4, 1), make_date(fy + 1, 3, 31), INTERVAL 1 DAY)) AS DATE) AS date FROM fy
)
SELECT date, fy AS fiscal_year, CAST(isodow(date) AS INTEGER) AS iso_weekday, dayname(date) AS weekday_name,
  isodow(date) >= 6 AS is_weekend
FROM days
