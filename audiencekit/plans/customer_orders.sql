-- Every customer's orders in any status, newest first then id descending, numbered.
WITH d AS (SELECT DISTINCT id, customer_id, amount, status, ordered_at FROM shop_orders WHERE customer_id IN (SELECT id FROM customers))
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at DESC, id DESC)::BIGINT AS position,
       id AS order_id, amount, status, ordered_at
FROM d
