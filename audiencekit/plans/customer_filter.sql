-- Customers matching search 'ri', city 'Tarnwick', tag 'vip' and channel 'email'.
SELECT * FROM customers
WHERE (coalesce(lower(name) LIKE '%ri%', false) OR coalesce(lower(email) LIKE '%ri%', false))
  AND city = 'Tarnwick' AND list_position(tags, 'vip') IS NOT NULL AND channel_preference = 'email'
