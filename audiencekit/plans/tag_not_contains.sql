-- Customers whose non-NULL tags lack 'vip'.
SELECT id, tags FROM customers WHERE tags IS NOT NULL AND list_position(tags, 'vip') IS NULL
