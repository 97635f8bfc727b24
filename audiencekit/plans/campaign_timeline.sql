-- The 50 newest logged events of each campaign's messages.
WITH e AS (
  SELECT m.campaign_id, e.id AS event_id, e.event_type, e.occurred_at,
         row_number() OVER (PARTITION BY m.campaign_id ORDER BY e.occurred_at DESC, e.id DESC) AS position
  FROM communication_events e JOIN communications m ON m.id = e.communication_id
)
SELECT campaign_id, position::INTEGER AS position, event_id, event_type, occurred_at FROM e WHERE position <= 50
