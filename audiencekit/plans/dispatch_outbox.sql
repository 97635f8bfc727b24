-- Queued messages with recipient contacts in per-campaign batches of 1000, numbered by message id.
SELECT m.id AS communication_id, m.campaign_id,
       ((row_number() OVER (PARTITION BY m.campaign_id ORDER BY m.id) - 1) // 1000 + 1)::INTEGER AS batch_no,
       c.email, c.phone, m.channel, m.message, 'https://crm.example.com/api/receipts' AS callback_url
FROM communications m LEFT JOIN customers c ON c.id = m.customer_id
WHERE m.status = 'queued'
