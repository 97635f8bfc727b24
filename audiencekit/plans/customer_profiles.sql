-- Every customer with completed-order count and spend (0 if none) and last order date (NULL if none).
WITH o AS (
  SELECT customer_id, count(*) AS n, sum(amount) AS spend, max(ordered_at) AS last_at
  FROM (SELECT DISTINCT id, customer_id, amount, ordered_at FROM shop_orders WHERE status = 'completed') d
  GROUP BY customer_id
)
SELECT c.*, coalesce(o.n, 0)::BIGINT AS total_orders, coalesce(o.spend, 0)::DECIMAL(20,2) AS total_spend, o.last_at AS last_order_date
FROM customers c LEFT JOIN o ON o.customer_id = c.id
