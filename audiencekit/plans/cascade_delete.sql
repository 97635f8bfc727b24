-- Rows removed and left per table when churned customers and completed campaigns are deleted with their dependents.
WITH gc AS (SELECT id FROM customers WHERE list_position(tags, 'churned') IS NOT NULL),
gk AS (SELECT id FROM campaigns WHERE status = 'completed'),
gm AS (SELECT id FROM communications WHERE customer_id IN (SELECT id FROM gc) OR campaign_id IN (SELECT id FROM gk))
SELECT 'customers' AS table_name,
       count(*) FILTER (WHERE id IN (SELECT id FROM gc))::BIGINT AS removed,
       count(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT id FROM gc))::BIGINT AS remaining FROM customers
UNION ALL
SELECT 'shop_orders', count(*) FILTER (WHERE customer_id IN (SELECT id FROM gc))::BIGINT,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM gc))::BIGINT FROM shop_orders
UNION ALL
SELECT 'campaigns', count(*) FILTER (WHERE status = 'completed')::BIGINT,
       count(*) FILTER (WHERE status IS NULL OR status <> 'completed')::BIGINT FROM campaigns
UNION ALL
SELECT 'communications', count(*) FILTER (WHERE id IN (SELECT id FROM gm))::BIGINT,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM gm))::BIGINT FROM communications
UNION ALL
SELECT 'communication_events', count(*) FILTER (WHERE communication_id IN (SELECT id FROM gm))::BIGINT,
       count(*) FILTER (WHERE communication_id IS NULL OR communication_id NOT IN (SELECT id FROM gm))::BIGINT
FROM communication_events
