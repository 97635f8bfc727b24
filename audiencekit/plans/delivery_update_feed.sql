-- One change record per applied receipt (sequential fold).
WITH RECURSIVE r AS (
  SELECT seq, communication_id AS cid, event, occurred_at, received_at, metadata,
         row_number() OVER (PARTITION BY communication_id ORDER BY seq) AS k
  FROM receipts
  WHERE communication_id IS NOT NULL AND communication_id <> '' AND event IS NOT NULL AND event <> ''
    AND communication_id IN (SELECT id FROM communications)
),
logged AS (SELECT DISTINCT communication_id AS cid, event_type AS event FROM communication_events),
fold AS (
  SELECT m.id AS cid, 0::BIGINT AS k, m.status AS cur, NULL::BIGINT AS seq, NULL::VARCHAR AS outcome
  FROM communications m WHERE m.id IN (SELECT cid FROM r)
  UNION ALL
  SELECT f.cid, r.k,
         CASE WHEN o.outcome = 'applied' THEN r.event ELSE f.cur END,
         r.seq, o.outcome
  FROM fold f
  JOIN r ON r.cid = f.cid AND r.k = f.k + 1
  CROSS JOIN LATERAL (
    SELECT CASE
      WHEN f.cur IN ('failed', 'clicked') THEN 'invalid_transition'
      WHEN (CASE r.event WHEN 'queued' THEN 0 WHEN 'sent' THEN 1 WHEN 'delivered' THEN 2 WHEN 'failed' THEN 2
                         WHEN 'opened' THEN 3 WHEN 'clicked' THEN 4 END) IS NULL THEN 'invalid_transition'
      WHEN (CASE f.cur WHEN 'queued' THEN 0 WHEN 'sent' THEN 1 WHEN 'delivered' THEN 2 WHEN 'failed' THEN 2
                       WHEN 'opened' THEN 3 WHEN 'clicked' THEN 4 END) IS NULL THEN 'invalid_transition'
      WHEN (CASE r.event WHEN 'queued' THEN 0 WHEN 'sent' THEN 1 WHEN 'delivered' THEN 2 WHEN 'failed' THEN 2
                         WHEN 'opened' THEN 3 WHEN 'clicked' THEN 4 END)
        <= (CASE f.cur WHEN 'queued' THEN 0 WHEN 'sent' THEN 1 WHEN 'delivered' THEN 2 WHEN 'failed' THEN 2
                       WHEN 'opened' THEN 3 WHEN 'clicked' THEN 4 END) THEN 'invalid_transition'
      WHEN EXISTS (SELECT 1 FROM logged l WHERE l.cid = r.cid AND l.event = r.event) THEN 'duplicate_event'
      ELSE 'applied' END AS outcome
  ) o
),
outcomes AS (
  SELECT x.seq, coalesce(f.outcome, 'invalid') AS outcome
  FROM receipts x LEFT JOIN fold f ON f.seq = x.seq
),
applied AS (
  SELECT x.seq, x.communication_id, x.event, coalesce(x.occurred_at, x.received_at) AS at_ts, x.metadata,
         m.campaign_id
  FROM receipts x JOIN outcomes o ON o.seq = x.seq AND o.outcome = 'applied'
  JOIN communications m ON m.id = x.communication_id
),
changes AS (
  SELECT communication_id AS id, arg_max(event, seq) AS new_status,
         max(at_ts) FILTER (WHERE event = 'sent') AS new_sent_at,
         max(at_ts) FILTER (WHERE event = 'delivered') AS new_delivered_at,
         max(at_ts) FILTER (WHERE event = 'opened') AS new_opened_at,
         max(at_ts) FILTER (WHERE event = 'clicked') AS new_clicked_at,
         max(at_ts) FILTER (WHERE event = 'failed') AS new_failed_at,
         max(CASE WHEN event = 'failed' THEN
               CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.reason') = 'VARCHAR'
                         AND json_extract_string(metadata, '$.reason') <> ''
                    THEN json_extract_string(metadata, '$.reason') ELSE 'unknown' END END) AS new_failure_reason,
         count(*) FILTER (WHERE event = 'failed') AS n_failed
  FROM applied GROUP BY communication_id
)
SELECT seq, communication_id, campaign_id, event, at_ts AS occurred_at FROM applied
