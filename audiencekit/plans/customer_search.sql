-- Customers whose name or email contains 'ka' ignoring case.
SELECT id, name, email FROM customers
WHERE coalesce(lower(name) LIKE '%ka%', false) OR coalesce(lower(email) LIKE '%ka%', false)
