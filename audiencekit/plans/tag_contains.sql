-- Customers whose non-NULL tags hold 'vip' exactly.
SELECT id, tags FROM customers WHERE tags IS NOT NULL AND list_position(tags, 'vip') IS NOT NULL
