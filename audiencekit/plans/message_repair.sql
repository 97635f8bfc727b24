WITH ranks(name, rank, place) AS (
  VALUES ('queued', 0, 0), ('sent', 1, 1), ('delivered', 2, 2), ('failed', 2, 3), ('opened', 3, 4), ('clicked', 4, 5)
), logged AS (
  SELECT communication_id AS id, max(rank) AS rank, arg_max(event_type, place) AS status,
    min(occurred_at) FILTER (event_type = 'sent') AS sent_at, min(occurred_at) FILTER (event_type = 'delivered') AS delivered_at,
    min(occurred_at) FILTER (event_type = 'opened') AS opened_at, min(occurred_at) FILTER (event_type = 'clicked') AS clicked_at,
    min(occurred_at) FILTER (event_type = 'failed') AS failed_at
  FROM communication_events JOIN ranks ON event_type = name GROUP BY communication_id
), repaired AS (
  SELECT m.id, CASE WHEN m.status IN ('queued', 'sent', 'delivered', 'opened') AND l.rank > r.rank THEN l.status ELSE m.status END AS status,
    coalesce(m.sent_at, l.sent_at) AS sent_at, coalesce(m.delivered_at, l.delivered_at) AS delivered_at,
    coalesce(m.opened_at, l.opened_at) AS opened_at, coalesce(m.clicked_at, l.clicked_at) AS clicked_at,
    coalesce(m.failed_at, l.failed_at) AS failed_at
  FROM communications m JOIN logged l USING (id) LEFT JOIN ranks r ON m.status = r.name
)
SELECT * FROM repaired
EXCEPT SELECT id, status, sent_at, delivered_at, opened_at, clicked_at, failed_at FROM communications
