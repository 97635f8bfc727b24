-- Per campaign: messages and those sent on a channel other than the recipient's preference.
SELECT m.campaign_id, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE coalesce(m.channel <> c.channel_preference, false))::BIGINT AS mismatched
FROM communications m LEFT JOIN customers c ON c.id = m.customer_id
GROUP BY m.campaign_id
