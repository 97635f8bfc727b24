-- Saved segments numbered newest first, ties by id descending.
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::BIGINT AS position,
       id, name, description, rules, customer_count, created_by, created_at
FROM segments
