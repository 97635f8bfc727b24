-- Contacts of customers whose latest completed order (1970-01-01 if none) is before as_of minus 90 days.
WITH last AS (
  SELECT customer_id, max(ordered_at) AS last_at
  FROM (SELECT DISTINCT id, customer_id, ordered_at FROM shop_orders WHERE status = 'completed') o
  GROUP BY customer_id
)
SELECT c.id, c.name, c.email, c.phone
FROM customers c LEFT JOIN last l ON l.customer_id = c.id
WHERE coalesce(l.last_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') < TIMESTAMPTZ '2026-10-03 00:00:00+00'
