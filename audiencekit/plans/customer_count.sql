-- All customers and those tagged 'new' preferring 'email'.
SELECT count(*)::BIGINT AS all_customers,
       count(*) FILTER (WHERE list_position(tags, 'new') IS NOT NULL AND channel_preference = 'email')::BIGINT AS matching
FROM customers
