-- Sent campaigns newest first with segment name and size and message totals.
WITH t AS (
  SELECT campaign_id, count(*) AS total_sent,
         count(*) FILTER (WHERE status IN ('delivered', 'opened', 'clicked')) AS total_delivered,
         count(*) FILTER (WHERE status = 'failed') AS total_failed,
         count(*) FILTER (WHERE status IN ('opened', 'clicked')) AS total_opened,
         count(*) FILTER (WHERE status = 'clicked') AS total_clicked
  FROM communications GROUP BY campaign_id
)
SELECT c.id, row_number() OVER (ORDER BY c.created_at DESC, c.id DESC)::BIGINT AS position,
       c.name, c.status, c.channel, c.created_at, s.name AS segment_name, s.customer_count AS segment_size,
       coalesce(t.total_sent, 0)::BIGINT AS total_sent, coalesce(t.total_delivered, 0)::BIGINT AS total_delivered,
       coalesce(t.total_failed, 0)::BIGINT AS total_failed, coalesce(t.total_opened, 0)::BIGINT AS total_opened,
       coalesce(t.total_clicked, 0)::BIGINT AS total_clicked
FROM campaigns c LEFT JOIN segments s ON s.id = c.segment_id LEFT JOIN t ON t.campaign_id = c.id
WHERE c.status = 'sent'
