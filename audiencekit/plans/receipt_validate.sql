-- Each receipt checked for an id, an event and a known message, with defaults filled in.
SELECT r.seq,
       (CASE WHEN r.communication_id IS NULL OR r.communication_id = '' THEN 'missing_id'
             WHEN r.event IS NULL OR r.event = '' THEN 'missing_event'
             WHEN m.id IS NULL THEN 'unknown_message' END) IS NULL AS valid,
       CASE WHEN r.communication_id IS NULL OR r.communication_id = '' THEN 'missing_id'
            WHEN r.event IS NULL OR r.event = '' THEN 'missing_event'
            WHEN m.id IS NULL THEN 'unknown_message' END AS reason,
       m.campaign_id, coalesce(r.occurred_at, r.received_at) AS occurred_at, coalesce(r.metadata, '{}') AS metadata
FROM receipts r LEFT JOIN communications m ON m.id = r.communication_id
