-- Messages whose status differs from their highest-ranked logged event ('queued' without log rows).
WITH ranked AS (
  SELECT communication_id, event_type,
         CASE event_type WHEN 'sent' THEN 2 WHEN 'delivered' THEN 4 WHEN 'failed' THEN 5
                         WHEN 'opened' THEN 6 WHEN 'clicked' THEN 8 WHEN 'queued' THEN 0 END AS o
  FROM communication_events
),
best AS (SELECT communication_id, arg_max(event_type, o) AS log_status FROM ranked WHERE o IS NOT NULL GROUP BY communication_id)
SELECT m.id AS communication_id, m.status, coalesce(b.log_status, 'queued') AS log_status
FROM communications m LEFT JOIN best b ON b.communication_id = m.id
WHERE m.status IS DISTINCT FROM coalesce(b.log_status, 'queued')
