WITH lines AS (
  SELECT upload_id, learner_id, pos - 1 AS line_no, regexp_replace(raw, '\r$', '') AS raw
  FROM (
    SELECT upload_id, learner_id, unnest(arr) AS raw, unnest(range(1, len(arr) + 1)) AS pos
    FROM (
      SELECT upload_id, learner_id, string_split(regexp_replace(content, '^﻿', ''), chr(10)) AS arr
      FROM log_uploads WHERE content IS NOT NULL AND content <> ''
    )
  )
  WHERE pos > 1
),
nonblank AS (SELECT * FROM lines WHERE raw <> ''),
split AS (
  SELECT *,
    CASE WHEN regexp_full_match(',' || raw, '(?:,(?:"(?:[^"]|"")*"[^,]*|[^",][^,]*|))+')
         THEN list_transform(
                regexp_extract_all(',' || raw, ',("(?:[^"]|"")*"[^,]*|[^",][^,]*|)', 1),
                lambda f: CASE WHEN starts_with(f, '"')
                          THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                               || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
                          ELSE f END)
    END AS fields
  FROM nonblank
),
typed AS (
  SELECT upload_id, learner_id, line_no, raw, fields,
    coalesce(len(fields) = 4, false) AS four,
    fields[1] AS date_text,
    CASE WHEN regexp_full_match(substr(fields[1], 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND substr(fields[1], 1, 4) <> '0000'
         THEN CAST(try_strptime(substr(fields[1], 1, 10), '%Y/%m/%d') AS DATE) END AS date,
    fields[2] AS category,
    regexp_replace(fields[3], '^ +| +$', '', 'g') AS h3,
    regexp_replace(fields[4], '^ +| +$', '', 'g') AS h4
  FROM split
),
classified AS (
  SELECT *,
    CASE WHEN NOT four THEN 'fields'
         WHEN date IS NULL THEN 'date'
         WHEN category = '' THEN 'category'
         WHEN NOT ((h3 = '' OR regexp_full_match(h3, '[0-9]+(?:\.[0-9]+)?'))
               AND (h4 = '' OR regexp_full_match(h4, '[0-9]+(?:\.[0-9]+)?'))) THEN 'hours'
    END AS reason,
    CASE WHEN h3 <> '' THEN TRY_CAST(h3 AS DOUBLE) END AS actual,
    CASE WHEN h4 <> '' THEN TRY_CAST(h4 AS DOUBLE) END AS target
  FROM typed
)
SELECT upload_id, learner_id, CAST(line_no AS INTEGER) AS line_no, date, date_text, category, actual, target
FROM classified WHERE reason IS NULL
