WITH bought AS (
  SELECT DISTINCT id, customer_id, amount, ordered_at FROM shop_orders
  WHERE status = 'completed' AND customer_id IN (SELECT id FROM customers)
), buyers AS (
  SELECT customer_id, max(ordered_at) AS latest, count(*) AS orders, sum(amount) AS spend FROM bought GROUP BY customer_id
)
SELECT customer_id,
  (1 + 5 * (rank() OVER (ORDER BY latest) - 1) // count(*) OVER ())::INT AS recency,
  (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency,
  (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS monetary
FROM buyers
