-- Every breach of the CRM schema's keys, unique rules, NOT NULL columns, length limits and foreign keys.
WITH pk AS (
  SELECT 'customers' AS t, id, count(*) AS n FROM customers GROUP BY id
  UNION ALL SELECT 'shop_orders', id, count(*) FROM shop_orders GROUP BY id
  UNION ALL SELECT 'segments', id, count(*) FROM segments GROUP BY id
  UNION ALL SELECT 'campaigns', id, count(*) FROM campaigns GROUP BY id
  UNION ALL SELECT 'communications', id, count(*) FROM communications GROUP BY id
  UNION ALL SELECT 'communication_events', id, count(*) FROM communication_events GROUP BY id
),
row_rules AS (
  SELECT 'customers' AS t, id, 'not_null:name' AS rule FROM customers WHERE name IS NULL
  UNION ALL SELECT 'customers', id, 'too_long:name' FROM customers WHERE length(name) > 255
  UNION ALL SELECT 'customers', id, 'too_long:email' FROM customers WHERE length(email) > 255
  UNION ALL SELECT 'customers', id, 'too_long:phone' FROM customers WHERE length(phone) > 20
  UNION ALL SELECT 'customers', id, 'too_long:channel_preference' FROM customers WHERE length(channel_preference) > 20
  UNION ALL SELECT 'customers', id, 'too_long:city' FROM customers WHERE length(city) > 100
  UNION ALL SELECT 'shop_orders', id, 'not_null:amount' FROM shop_orders WHERE amount IS NULL
  UNION ALL SELECT 'shop_orders', id, 'not_null:ordered_at' FROM shop_orders WHERE ordered_at IS NULL
  UNION ALL SELECT 'segments', id, 'not_null:name' FROM segments WHERE name IS NULL
  UNION ALL SELECT 'segments', id, 'not_null:rules' FROM segments WHERE rules IS NULL
  UNION ALL SELECT 'campaigns', id, 'not_null:name' FROM campaigns WHERE name IS NULL
  UNION ALL SELECT 'campaigns', id, 'not_null:message_template' FROM campaigns WHERE message_template IS NULL
  UNION ALL SELECT 'campaigns', id, 'not_null:channel' FROM campaigns WHERE channel IS NULL
  UNION ALL SELECT 'campaigns', id, 'too_long:name' FROM campaigns WHERE length(name) > 255
  UNION ALL SELECT 'campaigns', id, 'too_long:channel' FROM campaigns WHERE length(channel) > 20
  UNION ALL SELECT 'campaigns', id, 'too_long:status' FROM campaigns WHERE length(status) > 20
  UNION ALL SELECT 'communications', id, 'not_null:channel' FROM communications WHERE channel IS NULL
  UNION ALL SELECT 'communications', id, 'not_null:message' FROM communications WHERE message IS NULL
  UNION ALL SELECT 'communications', id, 'too_long:channel' FROM communications WHERE length(channel) > 20
  UNION ALL SELECT 'communications', id, 'too_long:status' FROM communications WHERE length(status) > 20
  UNION ALL SELECT 'communication_events', id, 'not_null:event_type' FROM communication_events WHERE event_type IS NULL
  UNION ALL SELECT 'communication_events', id, 'too_long:event_type' FROM communication_events WHERE length(event_type) > 30
  UNION ALL SELECT 'shop_orders', o.id, 'foreign_key:customer_id' FROM shop_orders o
    WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'campaigns', c.id, 'foreign_key:segment_id' FROM campaigns c
    WHERE c.segment_id IS NOT NULL AND c.segment_id NOT IN (SELECT id FROM segments WHERE id IS NOT NULL)
  UNION ALL SELECT 'communications', m.id, 'foreign_key:campaign_id' FROM communications m
    WHERE m.campaign_id IS NOT NULL AND m.campaign_id NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL)
  UNION ALL SELECT 'communications', m.id, 'foreign_key:customer_id' FROM communications m
    WHERE m.customer_id IS NOT NULL AND m.customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL SELECT 'communication_events', e.id, 'foreign_key:communication_id' FROM communication_events e
    WHERE e.communication_id IS NOT NULL AND e.communication_id NOT IN (SELECT id FROM communications WHERE id IS NOT NULL)
)
SELECT t AS table_name, 'primary_key' AS rule, coalesce(id, '') AS key_value, n::BIGINT AS rows
FROM pk WHERE id IS NULL OR n > 1
UNION ALL
SELECT t, rule, coalesce(id, ''), count(*)::BIGINT FROM row_rules GROUP BY t, rule, coalesce(id, '')
UNION ALL
SELECT 'customers', 'unique_email', email, count(*)::BIGINT FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'communication_events', 'unique_event', communication_id || '|' || event_type, count(*)::BIGINT
FROM communication_events WHERE communication_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY communication_id, event_type HAVING count(*) > 1
