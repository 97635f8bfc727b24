-- The first ten customers preferring 'whatsapp' by name (binary order, ties by id).
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY name, id) AS position FROM customers WHERE channel_preference = 'whatsapp'
),
o AS (
  SELECT customer_id, count(*) AS cnt, sum(amount) AS spend, max(ordered_at) AS last_at
  FROM (SELECT DISTINCT id, customer_id, amount, ordered_at FROM shop_orders WHERE status = 'completed') d
  GROUP BY customer_id
)
SELECT n.position::INTEGER AS position, n.id, n.name, n.city, coalesce(o.cnt, 0)::BIGINT AS total_orders,
       coalesce(o.spend, 0)::DECIMAL(20,2) AS total_spend, o.last_at AS last_order_date
FROM n LEFT JOIN o ON o.customer_id = n.id WHERE n.position <= 10
