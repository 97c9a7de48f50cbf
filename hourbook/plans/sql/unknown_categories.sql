WITH rows AS (SELECT DISTINCT ON (batch_id, line_no) category FROM study_log),
counts AS (SELECT category, count(*) AS entries FROM rows WHERE category IS NOT NULL GROUP BY category)
SELECT c.category, c.entries, t.category AS trimmed_match
FROM counts c
LEFT JOIN subjects t ON t.category = regexp_replace(c.category, '^[ \t　]+|[ \t　]+$', '', 'g')
WHERE c.category NOT IN (SELECT category FROM subjects)
