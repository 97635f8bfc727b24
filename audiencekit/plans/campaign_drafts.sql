-- Draft campaigns checked as definitions, with echoed audience size and template preview.
WITH d AS (
  SELECT c.*, s.id AS known, s.customer_count AS size,
         CASE WHEN c.name IS NULL OR c.name = '' THEN 'missing_name'
              WHEN c.segment_id IS NULL OR c.segment_id = '' THEN 'missing_segment'
              WHEN c.message_template IS NULL OR c.message_template = '' THEN 'missing_template'
              WHEN c.channel IS NULL OR c.channel = '' THEN 'missing_channel'
              WHEN s.id IS NULL THEN 'unknown_segment' END AS reason
  FROM campaigns c LEFT JOIN segments s ON s.id = c.segment_id
  WHERE c.status = 'draft'
)
SELECT id AS campaign_id, reason IS NULL AS accepted, reason, 'draft' AS status,
       CASE WHEN reason IS NULL THEN size END AS audience, substring(message_template, 1, 200) AS message_preview
FROM d
