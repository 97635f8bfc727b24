-- Orders with repeated extract rows collapsed, values as stored.
SELECT DISTINCT id, customer_id, amount, items, status, ordered_at, created_at FROM shop_orders
