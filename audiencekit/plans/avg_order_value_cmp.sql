-- Customers whose exact mean completed-order value exceeds 2500.
WITH completed AS (
  SELECT DISTINCT id, customer_id, amount, ordered_at FROM shop_orders
  WHERE status = 'completed' AND customer_id IS NOT NULL
),
agg AS (
  SELECT customer_id, count(*) AS n, sum(CAST(amount * 100 AS HUGEINT)) AS cents,
         min(ordered_at) AS first_at, max(ordered_at) AS last_at
  FROM completed GROUP BY customer_id
),
m AS (
  SELECT c.*, coalesce(a.n, 0)::BIGINT AS total_orders,
         coalesce(a.cents, 0) AS spend_cents,
         (coalesce(a.cents, 0) * 0.01)::DECIMAL(20,2) AS total_spend,
         CASE WHEN coalesce(a.n, 0) = 0 THEN 0::DECIMAL(14,6)
              ELSE (((a.cents * 20000 + a.n) // (2 * a.n)) * 0.000001)::DECIMAL(14,6) END AS avg_order_value,
         coalesce(a.first_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS first_order_date,
         coalesce(a.last_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_order_date
  FROM customers c LEFT JOIN agg a ON a.customer_id = c.id
)
SELECT id, total_orders, total_spend FROM m WHERE total_orders > 0 AND spend_cents > 250000 * total_orders
