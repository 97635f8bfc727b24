-- The five newest campaigns with segment name, recipients, delivered and opened.
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM campaigns
)
SELECT r.position::INTEGER AS position, r.id, r.name, r.channel, r.status, r.sent_at, r.created_at, s.name AS segment_name,
       (SELECT count(*) FROM communications m WHERE m.campaign_id = r.id)::BIGINT AS recipients,
       (SELECT count(*) FROM communications m WHERE m.campaign_id = r.id AND m.status IN ('delivered', 'opened', 'clicked'))::BIGINT AS delivered,
       (SELECT count(*) FROM communications m WHERE m.campaign_id = r.id AND m.status IN ('opened', 'clicked'))::BIGINT AS opened
FROM r LEFT JOIN segments s ON s.id = r.segment_id
WHERE r.position <= 5
