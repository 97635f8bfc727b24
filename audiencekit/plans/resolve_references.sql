-- Campaign references resolved: UUIDs pass through, other text matches names by substring.
WITH refs(ref) AS (VALUES ('broadcast'), ('WINTER'), ('push'), ('Nothing Like This'), ('00000000-0000-4000-8000-00000000000A')),
best AS (
  SELECT r.ref, arg_max(c.id, (c.created_at, c.id)) AS match_id
  FROM refs r JOIN campaigns c ON lower(c.name) LIKE '%' || lower(r.ref) || '%'
  GROUP BY r.ref
)
SELECT r.ref,
       CASE WHEN regexp_full_match(r.ref, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN r.ref ELSE b.match_id END AS resolved_id,
       (CASE WHEN regexp_full_match(r.ref, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN r.ref ELSE b.match_id END) IS NOT NULL AS found
FROM refs r LEFT JOIN best b ON b.ref = r.ref
