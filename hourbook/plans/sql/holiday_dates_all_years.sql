WITH good AS (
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
    FROM good 
  )
)
SELECT date, arg_max(holiday_name, (feed_year, fetched_at, pos)) AS holiday_name, count(*) AS listed
FROM listed WHERE date IS NOT NULL GROUP BY date
