-- Every non-empty message id the receipts name, with the message's campaign and status when found.
WITH k AS (SELECT DISTINCT communication_id FROM receipts WHERE communication_id IS NOT NULL AND communication_id <> '')
SELECT k.communication_id, m.id IS NOT NULL AS found, m.campaign_id, m.status
FROM k LEFT JOIN communications m ON m.id = k.communication_id
