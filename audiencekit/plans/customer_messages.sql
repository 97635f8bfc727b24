-- Each customer's 20 newest messages of known campaigns with the campaign name.
WITH r AS (
  SELECT m.customer_id, m.id, c.name AS campaign_name, m.channel, m.status, m.created_at,
         row_number() OVER (PARTITION BY m.customer_id ORDER BY m.created_at DESC, m.id DESC) AS position
  FROM communications m JOIN campaigns c ON c.id = m.campaign_id
)
SELECT customer_id, position::INTEGER AS position, id AS communication_id, campaign_name, channel, status, created_at
FROM r WHERE position <= 20
