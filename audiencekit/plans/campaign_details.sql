-- Every campaign with its segment's name and stored rules.
SELECT c.*, s.name AS segment_name, s.rules AS segment_rules
FROM campaigns c LEFT JOIN segments s ON s.id = c.segment_id
