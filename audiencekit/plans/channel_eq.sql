-- Customers preferring exactly 'sms'.
SELECT id, channel_preference FROM customers WHERE channel_preference = 'sms'
