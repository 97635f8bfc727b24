-- Pending messages and completion of every campaign that has messages.
SELECT m.campaign_id, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE m.status IS NULL OR m.status NOT IN ('delivered', 'failed', 'opened', 'clicked'))::BIGINT AS pending,
       count(*) FILTER (WHERE m.status IS NULL OR m.status NOT IN ('delivered', 'failed', 'opened', 'clicked')) = 0 AS completed
FROM communications m WHERE m.campaign_id IN (SELECT id FROM campaigns)
GROUP BY m.campaign_id
