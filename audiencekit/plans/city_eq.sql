-- Customers whose city is exactly 'Velmora'.
SELECT id, city FROM customers WHERE city = 'Velmora'
