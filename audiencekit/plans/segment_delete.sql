-- Outcome of deleting every segment named 'Auto segment...' plus an id that is no segment.
WITH req AS (
  SELECT id AS segment_id FROM segments WHERE starts_with(name, 'Auto segment')
  UNION SELECT 'no-such-id'
)
SELECT r.segment_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM segments s WHERE s.id = r.segment_id) THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM campaigns c WHERE c.segment_id = r.segment_id) THEN 'in_use'
            ELSE 'deleted' END AS outcome
FROM req r
