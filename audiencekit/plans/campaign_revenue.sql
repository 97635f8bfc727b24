WITH sent AS (
  SELECT id, campaign_id, customer_id, least(delivered_at, opened_at, clicked_at) AS reached_at FROM communications
), bought AS (
  SELECT DISTINCT id, customer_id, amount, ordered_at FROM shop_orders WHERE status = 'completed'
), credited AS (
  SELECT b.id, b.customer_id, b.amount, arg_max(s.campaign_id, (s.reached_at, s.id)) AS campaign_id
  FROM bought b JOIN sent s ON s.customer_id = b.customer_id
    AND s.reached_at <= b.ordered_at AND s.reached_at > b.ordered_at - INTERVAL 7 DAY
  GROUP BY ALL
), sales AS (
  SELECT campaign_id, count(*) AS orders, count(DISTINCT customer_id) AS buyers, sum(amount) AS revenue
  FROM credited GROUP BY campaign_id
)
SELECT c.campaign_id, c.reached, coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers,
  coalesce(revenue, 0)::DECIMAL(20,2) AS revenue
FROM (SELECT campaign_id, count(reached_at) AS reached FROM sent GROUP BY campaign_id) c
LEFT JOIN sales USING (campaign_id)
