-- Recipients with two or more messages from the same campaign.
SELECT campaign_id, customer_id, count(*)::BIGINT AS messages, list_sort(list(id)) AS ids, min(created_at) AS first_created
FROM communications GROUP BY campaign_id, customer_id HAVING count(*) >= 2
