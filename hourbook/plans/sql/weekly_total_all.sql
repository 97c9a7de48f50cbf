WITH entries AS (
  SELECT DISTINCT ON (batch_id, line_no) learner_id, batch_id, line_no, date, category, actual, target, uploaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log)
  WHERE date IS NOT NULL AND category IS NOT NULL
),
sums AS (
  SELECT strftime(date, '%y年%W週') AS week,
         coalesce(sum(actual), 0)::DOUBLE AS actual_total, coalesce(sum(target), 0)::DOUBLE AS target_total
  FROM entries GROUP BY ALL
)
SELECT week, actual_total, target_total,
  round(actual_total / nullif(target_total, 0) * 100, 1) AS achievement_rate,
  actual_total - target_total AS over_target,
  '合計' AS category
FROM sums
