-- Dashboard headline figures at as_of 2027-01-01 and the five newest campaigns.
WITH r AS (
  SELECT c.*, row_number() OVER (ORDER BY c.created_at DESC, c.id DESC) AS position, s.name AS segment_name
  FROM campaigns c LEFT JOIN segments s ON s.id = c.segment_id
),
rc AS (
  SELECT list({'id': r.id, 'name': r.name, 'channel': r.channel, 'status': r.status, 'sent_at': r.sent_at,
               'created_at': r.created_at, 'segment_name': r.segment_name,
               'recipients': (SELECT count(*) FROM communications m WHERE m.campaign_id = r.id)::BIGINT,
               'delivered': (SELECT count(*) FROM communications m WHERE m.campaign_id = r.id AND m.status IN ('delivered', 'opened', 'clicked'))::BIGINT,
               'opened': (SELECT count(*) FROM communications m WHERE m.campaign_id = r.id AND m.status IN ('opened', 'clicked'))::BIGINT}
              ORDER BY r.position) AS recent_campaigns
  FROM r WHERE r.position <= 5
),
m AS (
  SELECT count(*)::BIGINT AS total_messages,
         count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2026-12-25 00:00:00+00')::BIGINT AS messages_this_week,
         count(*) FILTER (WHERE status IN ('delivered', 'opened', 'clicked')) AS d,
         count(*) FILTER (WHERE status = 'failed') AS f
  FROM communications
)
SELECT (SELECT count(*) FROM customers)::BIGINT AS total_customers,
       (SELECT count(*) FROM campaigns)::BIGINT AS total_campaigns,
       (SELECT count(*) FROM campaigns WHERE status IN ('sending', 'sent') AND created_at > TIMESTAMPTZ '2026-12-25 00:00:00+00')::BIGINT AS active_campaigns,
       (SELECT count(*) FROM campaigns WHERE status = 'completed')::BIGINT AS completed_campaigns,
       m.total_messages, m.messages_this_week,
       CASE WHEN (m.d + m.f) > 0 THEN floor(CAST(m.d AS DOUBLE) / CAST((m.d + m.f) AS DOUBLE) * 100 * 10 + 0.5) / 10 ELSE 0.0 END AS avg_delivery_rate,
       rc.recent_campaigns
FROM m, rc
