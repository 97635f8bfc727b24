-- Page 2 (20 rows) of customers in Velmora matching 'an', newest first, with order figures.
WITH m AS (
  SELECT * FROM customers
  WHERE (coalesce(lower(name) LIKE '%an%', false) OR coalesce(lower(email) LIKE '%an%', false)) AND city = 'Velmora'
),
n AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM m),
o AS (
  SELECT customer_id, count(*) AS cnt, sum(amount) AS spend, max(ordered_at) AS last_at
  FROM (SELECT DISTINCT id, customer_id, amount, ordered_at FROM shop_orders WHERE status = 'completed') d
  GROUP BY customer_id
)
SELECT n.id, n.name, n.email, n.phone, n.channel_preference, n.city, n.tags, n.created_at,
       coalesce(o.cnt, 0)::BIGINT AS total_orders, coalesce(o.spend, 0)::DECIMAL(20,2) AS total_spend,
       o.last_at AS last_order_date, n.position::BIGINT AS position, (SELECT count(*) FROM m)::BIGINT AS total
FROM n LEFT JOIN o ON o.customer_id = n.id
WHERE n.position BETWEEN 21 AND 40
