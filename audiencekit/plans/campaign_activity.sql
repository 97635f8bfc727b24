-- Campaign headline counts at as_of 2027-01-01.
SELECT count(*)::BIGINT AS total_campaigns,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE status IN ('sending', 'sent') AND created_at > TIMESTAMPTZ '2026-12-25 00:00:00+00')::BIGINT AS active_this_week
FROM campaigns
