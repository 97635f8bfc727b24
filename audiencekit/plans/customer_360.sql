-- Every customer with all orders newest first and the 20 newest messages of known campaigns.
WITH d AS (SELECT DISTINCT id, customer_id, amount, status, ordered_at FROM shop_orders),
ol AS (
  SELECT customer_id, list({'id': id, 'amount': amount, 'status': status, 'ordered_at': ordered_at}
                           ORDER BY ordered_at DESC, id DESC) AS orders
  FROM d GROUP BY customer_id
),
r AS (
  SELECT m.customer_id, m.id, m.campaign_id, c.name AS campaign_name, m.channel, m.status, m.created_at,
         row_number() OVER (PARTITION BY m.customer_id ORDER BY m.created_at DESC, m.id DESC) AS position
  FROM communications m JOIN campaigns c ON c.id = m.campaign_id
),
ml AS (
  SELECT customer_id, list({'id': id, 'campaign_id': campaign_id, 'campaign_name': campaign_name, 'channel': channel,
                            'status': status, 'created_at': created_at} ORDER BY position) AS messages
  FROM r WHERE position <= 20 GROUP BY customer_id
)
SELECT c.*, coalesce(ol.orders, []) AS orders, coalesce(ml.messages, []) AS messages
FROM customers c LEFT JOIN ol ON ol.customer_id = c.id LEFT JOIN ml ON ml.customer_id = c.id
