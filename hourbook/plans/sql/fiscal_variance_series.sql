WITH entries AS (
  SELECT DISTINCT ON (batch_id, line_no) learner_id, batch_id, line_no, date, category, actual, target, uploaded_at
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(date_text, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(date_text, 1, 4) <> '0000' THEN CAST(try_strptime(substr(date_text, 1, 10), '%Y/%m/%d') AS DATE) END AS date FROM study_log)
  WHERE date IS NOT NULL AND category IS NOT NULL
),
sums AS (
  SELECT learner_id, category,
         coalesce(sum(actual), 0)::DOUBLE AS a, coalesce(sum(target), 0)::DOUBLE AS t
  FROM entries WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31' GROUP BY ALL
),
v AS (SELECT *, a - t AS v FROM sums)
SELECT v.learner_id, v.category, '実績' AS measure, a AS hours, v AS over_target,
       (CASE WHEN v > 0 THEN '+' WHEN v < 0 THEN '-' ELSE '' END) || printf('%.1f', round(abs(v), 1)) || '時間' AS label, s.sort_order
FROM v LEFT JOIN subjects s ON s.category = v.category
UNION ALL
SELECT v.learner_id, v.category, '目標', t, v, NULL, s.sort_order
FROM v LEFT JOIN subjects s ON s.category = v.category
