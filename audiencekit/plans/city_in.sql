-- Customers whose city is exactly one of three names.
SELECT id, city FROM customers WHERE city IN ('Velmora', 'São Verano', 'Lumeria')
